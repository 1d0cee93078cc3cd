"""Queries that run each corpus operator on a directory's `documents` table and return a compact, auditable result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm.classifier import score_quality
from tillhouse.llm.documents import read_table, text_or_empty
from tillhouse.llm.exact_dedup import mark_exact_duplicates, text_without_whitespace
from tillhouse.llm.licenses import COMMON_NOTICES, scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import plan_mix, assign_round_robin_weights
from tillhouse.llm.near_dedup import mark_near_duplicates
from tillhouse.llm.packing import SequenceCapacity, plan_sequences
from tillhouse.llm.paragraph_dedup import remove_repeated_paragraphs
from tillhouse.llm.quality_rules import judge_by_rules
from tillhouse.llm.sharding import write_shards
from tillhouse.llm.tokens import tokenize_into_chunks
from tillhouse.session import new_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 16
HOLDOUT_MODULUS = 5

TOKENIZER_NAME = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, exact-duplicate group size and normalized text hash."""
    marked = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").withColumn(
            "text_sha256", _text_digest()
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear earlier in the corpus, and report what was removed from each document."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines", "removed_chunks")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with round-robin source weights."""
    mix_plan = mix_in_turn(read_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the holdout set and return each document's probability of being high quality."""
    labels = training_labels(read_table(spark, data_dir, "labels"))
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `COMMON_NOTICES` match positions, license labels and restriction score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    common_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*COMMON_NOTICES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(common_notices).cast("long").alias("n_base"),
        array_min(common_notices["word"]).alias("first_word"),
        array_max(common_notices["word"]).alias("last_word"),
        _format_license_labels(common_notices).alias("base_labels"),
        _format_license_labels(col("notices")).alias("labels"),
        col("restriction").alias("score"),
        "expression",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules, weighted by estimated accuracy."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = judge_by_rules(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and substrings, and report the spans removed from each document."""
    cleaned = remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    removed_chars = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id",
        "text",
        "has_repeats",
        removed_chars.alias("removed_chars"),
        "removed_spans",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and return a manifest with one row per slot."""
    written = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_scratch_dir(spark, "shards"),
        NUM_SHARDS,
    )
    return written.select(
        "doc_id",
        (octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def mix_in_turn(docs: DataFrame) -> DataFrame:
    """Plan a mix with `SOURCE_WEIGHTS` assigned round-robin to the sources in code point order."""
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Plan training sequences. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return plan_sequences(
        tokenize_into_chunks(
            docs, tokenizer_file, EOD_TOKEN_ID, SEQUENCE_CAPACITY.tokens
        ),
        SEQUENCE_CAPACITY,
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return labels.filter(~is_held_out())


def is_held_out() -> Column:
    """Return whether a document is in the holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def _text_digest() -> Column:
    return sha2(text_without_whitespace(), 256)


def _format_license_labels(notices: Column) -> Column:
    return array_join(sort_array(array_distinct(notices["label"])), ",")
