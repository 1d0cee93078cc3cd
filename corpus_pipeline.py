"""Convert raw documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `labels.parquet`. Each stage consumes the previous stage's output. All
but the last return `DOCUMENT_COLUMNS` and drop any other columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillhouse.llm.classifier import score_quality
from tillhouse.llm.documents import WORD_PATTERN, configure_corpus_session, read_table
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import materialise_mix
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import mix_in_turn, pack_documents, training_labels
from tillhouse.session import build_session, materialize, temporary_copy

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by predicted quality. Null and empty texts are scored too; duplicate rows get the same prediction."""
    labels = training_labels(read_table(spark, sf_dir, "labels"))
    return score_quality(docs, labels).filter("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and update `n_chars`. Drop a document only if the removal leaves no words."""
    configure_corpus_session(spark)
    has_removed_lines = col("removed_lines") > 0
    cleaned_df = remove_repeated_lines(docs).filter(
        ~has_removed_lines | col("text").rlike(WORD_PATTERN)
    )
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each group of near-duplicate or identical rows. Texts with no words are all kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document ids. Null counts as a source."""
    configure_corpus_session(spark)
    return materialise_mix(mix_in_turn(docs)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token chunk a sequence and offset. A null or empty text becomes one end-of-document token."""
    configure_corpus_session(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents. Each intermediate result is kept in shared storage until the next is written."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as cleanup_stack:
        for _, stage in upstream_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    temporary_copy(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
