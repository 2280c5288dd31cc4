"""Predefined pipelines for the corpus operators. Each takes a SparkSession and a directory of input tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding). Tokenizer files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.decontamination import find_leaks
from wickline.llm.licenses import scan_licenses
from wickline.llm.near_duplicates import group_near_duplicates
from wickline.llm.neighbours import nearest_neighbours
from wickline.llm.pii import BASE_KINDS, KINDS, find_pii, fit_pii
from wickline.llm.quality import QualityModel, fit_quality_model, score_quality
from wickline.llm.repeats import remove_repeated_passages
from wickline.llm.segmentation import sample_segmentations
from wickline.llm.sharding import assign_shards
from wickline.llm.spans import bind_once
from wickline.llm.token_files import read_tokens, write_tokens
from wickline.scratch import scratch_path
from wickline.session import configure_session

NUM_SHARDS = 40
QUERY_ID_MODULUS = 100
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return configure_session(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_reference_sql(name: str) -> str:
    """Read the reference DuckDB query that defines a plan's expected result. It is not designed to scale."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> QualityModel:
    """Fit the quality model on two thirds of the labels, holding out the rest for evaluation."""
    return fit_quality_model(
        docs, read_corpus(spark, tables_dir, "labels").filter(~_is_held_out())
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    docs = read_corpus(spark, tables_dir)
    grouped_leaks = find_leaks(
        docs, read_corpus(spark, tables_dir, "benchmark")
    ).groupBy(F.col("doc_id").alias("holder"))
    leaks_per_doc = grouped_leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.min("edits").alias("fewest_edits"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_per_doc, F.expr("doc_id <=> holder"), "left")
        .selectExpr(
            "doc_id",
            "fewest_edits IS NOT NULL AS contaminated",
            "coalesce(items, array()) AS item_ids",
            "fewest_edits",
        )
    )


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one would shift all boundaries."""
    return assign_shards(read_corpus(spark, tables_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    docs = read_corpus(spark, tables_dir)
    scores = score_quality(docs, train_quality_model(spark, docs, tables_dir))
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document and verify them by round-trip decoding."""
    return sample_segmentations(
        read_corpus(spark, tables_dir), tokenizer_file(PIECE_MODEL)
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the representative to keep."""
    return group_near_duplicates(read_corpus(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_tokens(read_corpus(spark, tables_dir), path, tokenizer_file(BYTE_TOKENIZER))
    return read_tokens(spark, path).drop("ids")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document the passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_corpus(spark, tables_dir))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(read_corpus(spark, tables_dir))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, tables_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise PII per document: counts and a digest of the base spans, and all spans as `kind:start:end`."""

    def summarise(spans: Column) -> Column:
        def filter_by_kind(kind: Column | str) -> Column:
            return F.filter(spans, lambda span: span["kind"] == kind)

        def format_spans(kinds: tuple[str, ...]) -> Column:
            ordered_spans = F.flatten(F.transform(F.lit(list(kinds)), filter_by_kind))
            entries = F.transform(
                ordered_spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            )
            return F.array_join(entries, ",")

        counts = (
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        )
        digest = F.sha2(format_spans(BASE_KINDS), 256).alias("base_sha256")
        return F.array(F.struct(*counts, digest, format_spans(KINDS).alias("spans")))

    docs = read_corpus(spark, tables_dir)
    return find_pii(docs, fit_pii(docs)).select(
        "doc_id", F.inline(bind_once(F.col("spans"), summarise))
    )
