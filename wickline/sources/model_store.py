"""Marketplace storage for published model files and the signals the models produced."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.catalog import METADATA_FILE
from wickline.schemas import MODEL_KEYS, MODEL_FILES, MODEL_SIGNALS, Schema
from wickline.sources.replacement import BucketedTable

# A metadata file's row also stores the IDs of the votes applied to it, so both are updated together.
STORED_FILES = {**MODEL_FILES, "vote_ids": "array<bigint>"}


def scan_model_folder(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per `<root>/models/<user>/<model>/<version>/<file>`. Only metadata files are opened."""

    def scan_files(glob_pattern: str) -> DataFrame:
        files_df = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob_pattern)
            .load(f"{root}/models/*/*/*")
        )
        return files_df.selectExpr(
            "substring_index(path, '/', -5) AS path",
            "modificationTime AS modified_at",
            "string(content) AS content",
        )

    non_metadata_df = (
        scan_files("*")
        .drop("content")
        .filter(~F.col("path").endswith(f"/{METADATA_FILE}"))
    )
    return scan_files(METADATA_FILE).unionByName(
        non_metadata_df, allowMissingColumns=True
    )


@dataclass(frozen=True)
class ModelStore:
    """Two Parquet tables under one root. Files are stored as rows to avoid small-file reads when loading the catalog.

    Model versions are hash-partitioned by key into `shelves` buckets. A store's bucket count must never change.
    """

    spark: SparkSession
    root: str
    shelves: int = 64

    def _table(self, name: str, schema: Schema, version_hash: Column) -> BucketedTable:
        paths = f"{self.root}/{name}", f"{self.root}/staging/{name}"
        return BucketedTable(
            self.spark, *paths, schema, F.pmod(version_hash, self.shelves)
        )

    @property
    def files(self) -> BucketedTable:
        return self._table(
            "files", STORED_FILES, F.hash(F.substring_index("path", "/", 4))
        )

    @property
    def signals(self) -> BucketedTable:
        return self._table("signals", MODEL_SIGNALS, F.hash(*MODEL_KEYS))
