"""Small test corpora and reference implementations. All texts, including the low-quality ones, are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "va",
    "shé",
    "no",
    "pra",
    "dü",
    "is",
    "em",
    "or",
    "bel",
    "ga",
    "wy",
]
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "name",
    "value",
    "position",
    "group",
    "node",
    "ticket",
    "record",
    "count",
    "_spare",
    "a.b",
    "x`y",
)


def generate_prose(seed, word_count, line_words=40):
    """Generate sentences of synthetic words, a third of them short, with a line break every `line_words` words."""
    rng, parts = random.Random(seed), []
    for i in range(1, word_count + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice((1, 1, 2, 3, 3, 4))))
        parts += [word, "." * (rng.random() < 0.08), " " if i % line_words else "\n"]
    return "".join(parts[:-1]).capitalize()


def generate_low_quality_text(seed, word_count=120):
    """Generate prose with one of four quality defects, selected by `seed`."""
    clean_words = words(generate_prose(seed, word_count))
    return (
        " ".join(f"{word}###" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " ".join(word for word in clean_words[:6] for _ in range(word_count // 6)),
    )[seed % 4]


def replace_words(text, positions, prefix="edit"):
    """Replace the word at each given position with `prefix` followed by that position."""
    parts = re.split(r"(\s+)", text)
    for position in positions:
        parts[2 * position] = f"{prefix}{position}"
    return "".join(parts)


def edge_case_rows():
    """Return (doc_id, text, source) rows with nulls, blank and very long texts, ties, and duplicate rows and ids."""
    shared_text = generate_prose("story", 240, 20)
    long_text = generate_prose("long", 60_000)
    return [
        (1, shared_text, "a"),
        (1, shared_text, "a"),
        (1, generate_prose("same id", 70), "b"),
        (2, shared_text, None),
        (None, shared_text, "b"),
        (None, generate_prose("no id", 70), None),
        (None, None, None),
        (3, None, "a"),
        (4, "", "a"),
        (5, " \t\r\n\x0b\x0c\n", "é"),
        (6, "one", "B"),
        (7, "Ünï code \U0001f600 \x00 \x1f word\r\n\r\nİ ΑΣ", "b"),
        (-8, long_text, "b"),
        (2**62, long_text + " end", "a"),
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(items, length):
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def shingles(text):
    lowercase_words = words((text or "").translate(ASCII_LOWERCASE_MAP))
    return set(
        runs(lowercase_words, 5)
        or ([tuple(lowercase_words)] if lowercase_words else [])
    )


def brute_force_components(texts):
    """Return the lowest index in each text's connected component, linking all pairs with Jaccard similarity >= 0.75."""
    shingle_sets, roots = [shingles(text) for text in texts], list(range(len(texts)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and roots[i] != roots[j]
                and 100 * len(left & right) >= 75 * len(left | right)
            ):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots


def table(rows):
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, text and "en", *(source or ["web"]), len(text or "") or None)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )


def create_documents_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir, rows, labels=()):
    """Write the `documents` and `labels` Parquet files. Labels are (doc_id, quality) tuples."""
    pq.write_table(table(rows), output_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, label)) for label in labels], schema
    )
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)


def read_sample_texts(data_dir):
    docs_table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(docs_table["doc_id"].to_pylist(), docs_table["text"].to_pylist()))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
