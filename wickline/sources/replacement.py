"""Read-modify-write helpers for Parquet tables. Parquet has no transactions, so concurrent writers are not supported."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.schemas import Schema, conform, to_ddl, empty
from wickline.sources.exports import DYNAMIC_OVERWRITE_OPTIONS, by_folder
from wickline.sources.tables import read_or_empty

BUCKET_COLUMN = "shelf"
_UNDONE, _NOTE = "_UNDONE", "_NOTE"


def find_pending_backups(spark: SparkSession, staging_dir: str) -> list[str]:
    """The backups left by rewrites that stopped half-way and have not been undone."""
    backups = files.matches(spark, f"{staging_dir}/*")
    return [
        path
        for path in backups
        if files.is_complete(spark, path)
        and not files.exists(spark, f"{path}/{_UNDONE}")
    ]


def ensure_no_incomplete_rewrite(spark: SparkSession, staging_dir: str) -> None:
    if backups := find_pending_backups(spark, staging_dir):
        raise RuntimeError(
            f"a rewrite stopped half-way; run it again to restore the table from {backups[0]}"
        )


@dataclass(frozen=True)
class TableRewriter:
    """Rewrites a table in place, keeping a backup under `staging` until the new data is written.

    A failed rewrite is rolled back before the next one starts, so a retried job applies its change only once.
    """

    spark: SparkSession
    staging: str
    schema: Schema
    read: Callable[[], DataFrame]
    overwrite: Callable[[DataFrame], None]

    def _backed_up(self, backup_dir: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(f"{backup_dir}/rows")

    def undo_unfinished(self) -> None:
        for backup_dir in find_pending_backups(self.spark, self.staging):
            self.overwrite(self._backed_up(backup_dir))
            files.write_text(self.spark, f"{backup_dir}/{_UNDONE}", "")

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        self.undo_unfinished()
        with files.staging_folder(self.spark, self.staging) as backup_dir:
            self.read().write.parquet(f"{backup_dir}/rows")
            transformed_df = conform(
                transform(self._backed_up(backup_dir)), self.schema
            )
            files.mark_complete(self.spark, backup_dir)
            self.overwrite(transformed_df)


@dataclass(frozen=True)
class BucketedTable:
    """A table partitioned by bucket ID, so a rewrite replaces only the affected buckets.

    `shelf` is the expression that computes each row's bucket ID, an integer in a bounded range.
    """

    spark: SparkSession
    path: str
    staging: str
    schema: Schema
    shelf: Column

    def rows(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the currently stored rows without checking for an incomplete rewrite."""
        stored_df = read_or_empty(
            self.spark, self.path, {**self.schema, BUCKET_COLUMN: "int"}
        )
        return (
            stored_df
            if buckets is None
            else stored_df.filter(F.col(BUCKET_COLUMN).isin(*buckets))
        ).drop(BUCKET_COLUMN)

    def read(self) -> DataFrame:
        ensure_no_incomplete_rewrite(self.spark, self.staging)
        return self.rows()

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, filling missing columns with null."""
        conformed_df = conform(
            empty(self.spark, self.schema).unionByName(rows, allowMissingColumns=True),
            self.schema,
        )
        by_folder(
            conformed_df.withColumn(BUCKET_COLUMN, self.shelf), [BUCKET_COLUMN]
        ).mode("append").parquet(self.path)

    def _shelves(self, rows: DataFrame) -> set[int]:
        return {bucket for (bucket,) in rows.select(self.shelf).distinct().collect()}

    def _overwrite(self, buckets: set[int], rows: DataFrame) -> None:
        writer = by_folder(
            rows.withColumn(BUCKET_COLUMN, self.shelf), [BUCKET_COLUMN]
        ).options(**DYNAMIC_OVERWRITE_OPTIONS)
        writer.mode("overwrite").parquet(self.path)
        for stale_bucket in buckets and buckets - self._shelves(rows):
            empty(self.spark, self.schema).write.mode("overwrite").parquet(
                f"{self.path}/{BUCKET_COLUMN}={stale_bucket}"
            )

    def _rewriter(self, buckets: set[int]) -> TableRewriter:
        read = partial(self.rows, sorted(buckets))
        overwrite = partial(self._overwrite, buckets)
        return TableRewriter(self.spark, self.staging, self.schema, read, overwrite)

    def undo_unfinished(self) -> None:
        self._rewriter(set()).undo_unfinished()

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets that the rows of `affected_df` map to by applying `transform` to their contents."""
        self.undo_unfinished()
        if buckets := self._shelves(affected_df):
            self._rewriter(buckets).apply(transform)


@dataclass(frozen=True)
class VersionedTable:
    """A table with sequential versions (0, 1, 2...), each computed from the previous one.

    Versions alternate between two directories, so the previous version is intact when a failed write is retried.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def _folder(self, version: int) -> str:
        return f"{self.path}/{('even', 'odd')[version % 2]}"

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        markers = files.matches(
            self.spark, f"{self.path}/*/{files.COMPLETION_MARKER}_*"
        )
        return max((int(marker.rsplit("_", 1)[1]) for marker in markers), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version < 0:
            return empty(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._folder(version)
        )

    def stage(self, rows: DataFrame, version: int, note: str = "") -> DataFrame:
        """Write a version and its note without committing it, and return the staged rows."""
        conform(rows, self.schema).write.mode("overwrite").parquet(
            self._folder(version)
        )
        files.write_text(self.spark, f"{self._folder(version)}/{_NOTE}", note)
        return self.read(version)

    def commit(self, version: int) -> None:
        files.write_text(
            self.spark,
            f"{self._folder(version)}/{files.COMPLETION_MARKER}_{version}",
            "",
        )

    def note(self, version: int) -> str:
        return files.read_text(self.spark, f"{self._folder(version)}/{_NOTE}")

    def write(self, rows: DataFrame, version: int) -> None:
        self.stage(rows, version)
        self.commit(version)
