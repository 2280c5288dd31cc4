"""Data lake storage, with one Parquet table per stage and asset type.

    <root>/bronze/bars/asset_type=cryptos/load_date=.../     raw bars with epoch timestamps
    <root>/bronze/rates/asset_type=forex/load_date=.../      raw bars with string timestamps
    <root>/silver/type=cryptos/symbol=.../year=.../          cleaned history
    <root>/gold/type=cryptos/stage=.../                      first and last timestamp of each series

The asset type is a partition column, so one job can read or write the tables of several types.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.functions.times import Instant, to_utc_datetime
from wickline.operators import coverage, refine
from wickline.operators.bars import filter_bars
from wickline.schemas import (
    BAR_TYPES,
    BRONZE_BARS,
    BRONZE_RATES,
    GOLD,
    SILVER,
    Schema,
    conform,
    to_ddl,
    empty,
)
from wickline.session import configure_session
from wickline.sources.exports import (
    DYNAMIC_OVERWRITE_OPTIONS,
    STATIC_OVERWRITE_OPTIONS,
    by_folder,
    partitioned_writer_by_parent,
)
from wickline.sources.replacement import TableRewriter, ensure_no_incomplete_rewrite

AssetTypes = Sequence[str] | None

_GOLD_PARTITION_COLUMNS = ["type", "stage"]
_SILVER_SORT_COLUMNS = ("base_currency", "frequency", "datetime")
# Spark includes the same UUID in every file name of a write. Any other file counts as a separate write.
_WRITE_ID_PATTERN = r"^(?:part-\d+-)?([0-9a-f-]{36}|.*)"


def count_files_by_write(table: DataFrame) -> Counter[str]:
    """Count a table's files per write ID, using only the file listing."""
    return Counter(
        re.match(_WRITE_ID_PATTERN, path.rpartition("/")[2])[1]
        for path in table.inputFiles()
    )


def split_table_name(name: str) -> tuple[str, str]:
    """Split a catalog name such as silver_t_cryptos into its stage and asset type."""
    match = re.fullmatch(rf"({coverage.BRONZE}|{coverage.SILVER})_t_(\w+)", name)
    if not match:
        raise ValueError(f"unknown table {name!r}")
    return match[1], match[2]


@dataclass(frozen=True)
class Lake:
    """Reads and writes lake tables. Readers default to all asset types and treat missing tables as empty.

    Files whose write ID is in `skipped` are never opened. See `count_files_by_write`.
    """

    spark: SparkSession
    root: str
    skipped: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def _read(
        self, stage: str, type_column: str, schema: Schema, asset_types: AssetTypes
    ) -> DataFrame:
        base_path = f"{self.root}/{stage}"
        paths = (
            [base_path]
            if asset_types is None
            else [f"{base_path}/{type_column}={name}" for name in asset_types]
        )
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return empty(self.spark, schema)
        reader = self.spark.read.schema(
            to_ddl({**schema, type_column: "string"})
        ).option("basePath", base_path)
        df = reader.parquet(*paths)
        if self.skipped:
            df = df.filter(
                ~F.regexp_extract("_metadata.file_name", _WRITE_ID_PATTERN, 1).isin(
                    *self.skipped
                )
            )
        return df.select(*schema)

    def _staging(self, asset_type: str) -> str:
        return f"{self.root}/staging/silver_t_{asset_type}"

    def bronze_bars(self, asset_types: AssetTypes = None) -> DataFrame:
        return self._read("bronze/bars", "asset_type", BRONZE_BARS, asset_types)

    def bronze_rates(self, asset_types: AssetTypes = None) -> DataFrame:
        return self._read("bronze/rates", "asset_type", BRONZE_RATES, asset_types)

    def loaded(self, asset_types: AssetTypes = None) -> DataFrame:
        """Read bronze bars and rates into a common schema with parsed timestamps."""
        return refine.from_bronze(
            self.bronze_bars(asset_types), self.bronze_rates(asset_types)
        )

    def silver(self, asset_types: AssetTypes = None) -> DataFrame:
        for asset_type in asset_types or ["*"]:
            ensure_no_incomplete_rewrite(self.spark, self._staging(asset_type))
        # An empty partition value is read back as null. Symbols are never null, so restore the empty string.
        return self._read("silver", "type", SILVER, asset_types).fillna({"symbol": ""})

    def silver_between(
        self, start: Instant, end: Instant, asset_types: AssetTypes = None
    ) -> DataFrame:
        """Read silver in an inclusive time range. Adds a year filter for partition pruning, as Spark cannot infer it."""
        year_filter = F.col("year").between(
            to_utc_datetime(start).year, to_utc_datetime(end).year
        )
        return filter_bars(self.silver(asset_types).filter(year_filter), start, end)

    def gold(self, asset_types: AssetTypes = None) -> DataFrame:
        """Read the coverage catalog for all stages."""
        return self._read("gold", "type", GOLD, asset_types)

    def table(self, name: str) -> DataFrame:
        """Read a table by its catalog name."""
        stage, asset_type = split_table_name(name)
        if stage == coverage.SILVER:
            return self.silver([asset_type])
        return (
            self.bronze_bars([asset_type])
            if asset_type in BAR_TYPES
            else self.bronze_rates([asset_type])
        )

    def marks(self, stage: str, asset_types: AssetTypes = None) -> DataFrame:
        """Return the high-water mark (latest timestamp) of each series in a stage, as recorded in gold."""
        return coverage.marks(self.gold(asset_types), stage)

    def _append_bronze(self, rows: DataFrame, kind: str) -> None:
        # Each load has a single load_date, so tasks can write their rows without a shuffle.
        rows.write.partitionBy("asset_type", "load_date").mode("append").parquet(
            f"{self.root}/bronze/{kind}"
        )

    def append_bronze_bars(self, rows: DataFrame) -> None:
        self._append_bronze(conform(rows, BRONZE_BARS), "bars")

    def append_bronze_rates(self, rows: DataFrame) -> None:
        self._append_bronze(
            conform(rows, BRONZE_RATES).withColumn("asset_type", F.lower("type")),
            "rates",
        )

    def append_silver(self, rows: DataFrame) -> None:
        writer = partitioned_writer_by_parent(
            conform(rows, SILVER), ["type", "symbol", "year"], _SILVER_SORT_COLUMNS
        )
        writer.mode("append").parquet(f"{self.root}/silver")

    def rewrite_silver(
        self, asset_type: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite one silver table in place by applying `transform`. Partitions left empty are removed."""

        def overwrite(rows: DataFrame) -> None:
            writer = by_folder(
                rows.drop("type"), ["symbol", "year"], _SILVER_SORT_COLUMNS
            ).options(**STATIC_OVERWRITE_OPTIONS)
            writer.mode("overwrite").parquet(f"{self.root}/silver/type={asset_type}")

        staging_dir = self._staging(asset_type)
        TableRewriter(
            self.spark,
            staging_dir,
            SILVER,
            lambda: self.silver([asset_type]),
            overwrite,
        ).apply(transform)

    def write_gold(self, rows: DataFrame) -> None:
        """Overwrite the (type, stage) partitions present in `rows`. Old files are kept until the new ones are written."""
        writer = by_folder(conform(rows, GOLD), _GOLD_PARTITION_COLUMNS).options(
            **DYNAMIC_OVERWRITE_OPTIONS
        )
        writer.mode("overwrite").parquet(f"{self.root}/gold")

    def replace_gold(self, rows: DataFrame, asset_types: AssetTypes = None) -> None:
        """Replace all coverage for the given asset types with `rows`, truncating partitions that have no new rows."""
        existing_df = self.gold(asset_types)
        stale_partitions = (
            existing_df.select(_GOLD_PARTITION_COLUMNS)
            .subtract(rows.select(_GOLD_PARTITION_COLUMNS))
            .collect()
            if existing_df.inputFiles()
            else []
        )
        self.write_gold(rows)
        for asset_type, stage in stale_partitions:
            empty_df = empty(self.spark, GOLD).drop(*_GOLD_PARTITION_COLUMNS)
            empty_df.write.mode("overwrite").parquet(
                f"{self.root}/gold/type={asset_type}/stage={stage}"
            )
