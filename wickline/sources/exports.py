"""CSV, JSON and Parquet snapshot exports for downstream tools."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.functions.text import partition_values
from wickline.operators.layout import Layout, chain_operators
from wickline.schemas import MODEL_KEYS, Schema, to_ddl, empty

log = logging.getLogger(__name__)

# Preserve microseconds, surrounding whitespace, quotes and line breaks. Null is an empty field; an empty string is "".
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A static overwrite replaces the whole table; a dynamic overwrite replaces only the partitions being written.
STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}
DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


def by_folder(
    rows: DataFrame, folders: Sequence[str], order: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by `folders` that writes few files per partition but splits skewed ones across tasks."""
    return (
        rows.hint("rebalance", *folders)
        .sortWithinPartitions(*folders, *order)
        .write.partitionBy(*folders)
    )


def partitioned_writer_by_parent(
    rows: DataFrame, folders: Sequence[str], order: Sequence[str] = ()
) -> DataFrameWriter:
    """Like `by_folder`, but for many small partitions, where directory creation dominates. Reads `rows` twice.

    Partitions with the same parent directory go to one task, so the parent is created once and committed with a
    single rename. Tasks are sized by row count, so a growing table gets more tasks rather than more files per
    partition. Only oversized parents are split across tasks.
    """

    def repartition_for_write(df: DataFrame, layout: Layout) -> DataFrame:
        return layout.gather(df) if layout.all_short else df.hint("rebalance", *folders)

    return (
        chain_operators(rows, folders[:-1], repartition_for_write)
        .sortWithinPartitions(*folders, *order)
        .write.partitionBy(*folders)
    )


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a previous unpartitioned export, but never a directory with other content."""
    files.ensure_replaceable(rows.sparkSession, path)
    return rows.write.mode("overwrite")


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files that include a header."""
    safe_overwrite_writer(rows, path).options(**LOSSLESS_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Recursively read the output of `write_csv` or `write_run_csv` under `path`. Headers must match the schema."""
    if not files.exists(spark, path):
        return empty(spark, schema)
    # No field can match the random nullValue sentinel, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **LOSSLESS_CSV_OPTIONS,
        multiLine=True,
        recursiveFileLookup=True,
        nullValue=uuid.uuid4().hex,
    )
    return reader.schema(to_ddl(schema)).csv(path, enforceSchema=False)


def materialize_as_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as CSV and read them back, so downstream steps do not recompute them."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, dict(rows.dtypes))


def with_run_folder(rows: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Add a `run` partition column: a slug of the run's keys plus their hash, valid and unique on any file system."""
    slug = F.substring(
        F.regexp_replace(F.concat_ws("_", *keys), r"[^\w.]+", "-"), 1, 100
    )
    return rows.withColumn("run", F.concat_ws("_", slug, F.hex(F.xxhash64(*keys))))


def write_run_partitions(signals_df: DataFrame, path: str) -> None:
    """Write CSV partitioned by `run` without a shuffle, overwriting only the runs present in `signals_df`."""
    writer = signals_df.sortWithinPartitions("run", "datetime").write.partitionBy("run")
    writer.options(**LOSSLESS_CSV_OPTIONS, **DYNAMIC_OVERWRITE_OPTIONS).mode(
        "overwrite"
    ).csv(path)


def truncate_stale_runs(current_df: DataFrame, path: str, schema: Schema) -> None:
    """Overwrite every exported run under `path` that is not in `current_df` with a header-only file."""
    spark = current_df.sparkSession
    if files.exists(spark, path):
        files_df = (
            spark.read.format("binaryFile")
            .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
            .load(path)
        )
        exported_df = files_df.select(
            partition_values(F.substring_index("path", "/", -2))["run"].alias("run")
        ).dropna()
        headers_df = exported_df.subtract(current_df.select("run")).withColumn(
            "header", F.lit(",".join(schema))
        )
        headers_df.write.partitionBy("run").options(**DYNAMIC_OVERWRITE_OPTIONS).mode(
            "overwrite"
        ).text(path)


def write_run_csv(
    signals_df: DataFrame, path: str, keys: Sequence[str] = MODEL_KEYS
) -> None:
    """Write each run to its own partition, rebalanced into few files. The original key values remain in the rows."""
    write_run_partitions(
        with_run_folder(signals_df.hint("rebalance", *keys), keys), path
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite `path` with JSON Lines files."""
    safe_overwrite_writer(rows, path).json(
        path, timestampFormat=LOSSLESS_CSV_OPTIONS["timestampFormat"]
    )


def write_snapshot(rows: DataFrame, path: str, year_of: str | None = None) -> None:
    """Overwrite a Snappy Parquet snapshot. With `year_of`, partition by that column's year and replace only those years."""
    if year_of is None:
        writer = safe_overwrite_writer(rows, path)
    else:
        writer = (
            rows.withColumn("year", F.year(year_of))
            .write.partitionBy("year")
            .options(**DYNAMIC_OVERWRITE_OPTIONS)
        )
    writer.mode("overwrite").parquet(path, compression="snappy")


def write_report(rows: DataFrame, root: str, name: str) -> None:
    """Overwrite a CSV report under `<root>/reports`."""
    path = f"{root}/reports/{name}"
    write_csv(rows.hint("rebalance"), path)
    log.info("report written to %s", path)
