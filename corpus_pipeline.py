"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its output is materialized
before the next stage starts, so losing an executor recomputes at most one stage. All stages accept full-length texts
and return an empty result for empty input. All but the last preserve every input column, regardless of its name.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import decontaminate
from wickline.llm.near_duplicates import drop_near_duplicates
from wickline.llm.pii import fit_pii, mask_pii
from wickline.llm.plans import (
    PIECE_MODEL,
    train_quality_model,
    read_corpus,
    tokenizer_file,
)
from wickline.llm.quality import filter_by_quality
from wickline.llm.segmentation import sample_segmentations
from wickline.scratch import scratch_path, scratch_scope
from wickline.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality.

    A tied vote keeps the document. Null and empty texts get the overall majority label, and duplicate rows get the
    same prediction.
    """
    return filter_by_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Duplicate rows are reduced to one. Rows with no words or a null id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and update `n_chars`. All rows are kept and nulls stay null."""
    masked = mask_pii(docs, fit_pii(docs))
    return (
        masked.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each text and validate each one by decoding it.

    A null or empty text yields one row with no token ids. Duplicate rows get the same samples.
    """
    return sample_segmentations(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, deleting each stage's scratch data once its output is written."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
