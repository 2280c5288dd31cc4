"""The gold catalog of each series' time coverage, used to drive incremental loads and validate read requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.text import table_name
from wickline.operators.joins import lookup_join
from wickline.schemas import GOLD, SERIES_KEYS, conform
from wickline.scratch import materialize

BRONZE, SILVER = "bronze", "silver"
STAGE_SERIES_KEYS = ("stage", "type", *SERIES_KEYS)
COVERAGE_SCHEMA = {
    **dict.fromkeys(STAGE_SERIES_KEYS, "string"),
    **dict.fromkeys(("init_datetime", "end_datetime"), "timestamp"),
    "row_count": "bigint",
}

ALL_SYMBOLS = "ALL_SYMBOLS"
FIRST_YEAR, LAST_YEAR = 0, 9999

# Sources of backfilled bars, and the gap in days at which the exchange's candle history no longer suffices.
FROM_CANDLES, FROM_TRADES = "ApiOHLC", "ApiTrades"
CANDLE_LOOKBACK_DAYS = 7


def stage_timestamps(bars: DataFrame, stage: str) -> DataFrame:
    """Select the series keys and timestamp of each bar, tagged with `stage`. Null timestamps are dropped."""
    timestamps = bars.select(
        F.lit(stage).alias("stage"),
        F.lower("type").alias("type"),
        *SERIES_KEYS,
        "datetime",
    )
    return timestamps.filter("datetime IS NOT NULL")


def census(timestamps: DataFrame) -> DataFrame:
    """Compute the first timestamp, last timestamp and row count per stage and series."""
    return timestamps.groupBy(*STAGE_SERIES_KEYS).agg(
        F.min("datetime").alias("init_datetime"),
        F.max("datetime").alias("end_datetime"),
        F.count("*").alias("row_count"),
    )


def merge_coverage(partial_coverage: DataFrame) -> DataFrame:
    """Merge coverage statistics computed over separate sets of files."""
    return partial_coverage.groupBy(*STAGE_SERIES_KEYS).agg(
        F.min("init_datetime").alias("init_datetime"),
        F.max("end_datetime").alias("end_datetime"),
        F.sum("row_count").alias("row_count"),
    )


def compute_lake_coverage(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return census(
        stage_timestamps(bronze, BRONZE).unionByName(stage_timestamps(silver, SILVER))
    )


def to_gold(coverage: DataFrame) -> DataFrame:
    with_table_name = coverage.withColumn("table_name", table_name("stage", "type"))
    return conform(with_table_name.withColumnRenamed("frequency", "frequencies"), GOLD)


def extend_coverage(gold: DataFrame, bars: DataFrame, stage: str) -> DataFrame:
    """Extend the gold catalog to cover `bars`, without rescanning the data it already describes."""
    endpoints = gold.withColumnRenamed("frequencies", "frequency").select(
        *STAGE_SERIES_KEYS,
        F.explode(F.array("init_datetime", "end_datetime")).alias("datetime"),
    )
    return to_gold(census(endpoints.unionByName(stage_timestamps(bars, stage))))


def marks(gold: DataFrame, stage: str) -> DataFrame:
    """Return each series' watermark (its latest timestamp in `stage`) as `mark`."""
    stage_coverage = gold.filter(F.col("stage") == stage).withColumnRenamed(
        "frequencies", "frequency"
    )
    return stage_coverage.groupBy(*SERIES_KEYS).agg(F.max("end_datetime").alias("mark"))


def with_watermarks(bars: DataFrame, watermarks: DataFrame) -> DataFrame:
    return lookup_join(bars, watermarks, SERIES_KEYS, "left")


# Predicates on bars joined to their watermarks. If a series has no watermark, all its bars are new and none are late.
IS_NEW = "datetime IS NOT NULL AND (mark IS NULL OR datetime > mark)"
IS_LATE = "datetime < mark"


def filter_after_watermark(bars: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the bars strictly after their series' watermark."""
    return with_watermarks(bars, watermarks).filter(IS_NEW).drop("mark")


def with_staleness(
    watermarks: DataFrame, run_date: date, lookback_days: int = CANDLE_LOOKBACK_DAYS
) -> DataFrame:
    """Add `days_behind` and the backfill `origin`: candles if the gap is under `lookback_days`, otherwise trades."""
    days_behind = F.datediff(F.lit(run_date), F.to_date("mark"))
    origin = F.when(days_behind < lookback_days, FROM_CANDLES).otherwise(FROM_TRADES)
    return watermarks.withColumns({"days_behind": days_behind, "origin": origin})


def _year_spans(gold: DataFrame) -> DataFrame:
    """Collect the distinct year spans and their symbol counts per table and symbol, with an ALL_SYMBOLS rollup.

    There are few distinct spans regardless of the symbol count, so a request never fans out to one row per symbol.
    """
    symbol_spans = gold.groupBy("table_name", "symbol").agg(
        F.expr("year(min(init_datetime)) AS opens"),
        F.expr("year(max(end_datetime)) AS closes"),
    )
    with_rollup = symbol_spans.withColumn(
        "symbol", F.expr(f"explode(array_distinct(array(symbol, '{ALL_SYMBOLS}')))")
    )
    spans = with_rollup.groupBy("table_name", "symbol", "opens", "closes").agg(
        F.count("*").alias("symbols")
    )
    return spans.groupBy("table_name", "symbol").agg(
        F.expr("collect_list(struct(opens, closes, symbols)) AS spans")
    )


def resolve_requests(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Validate requests (table_name, symbol, from_year, to_year) against the catalog; a null symbol or year is a wildcard.

    Adds `status` and, where it is ok, statistics for the requested years clamped to each symbol's coverage:
    `symbols`, `symbol_years`, `first_year` and `last_year`.
    """
    spans = materialize(_year_spans(gold), "year-spans")
    known_tables = spans.filter(F.col("symbol") == ALL_SYMBOLS).selectExpr(
        "table_name", "true AS known_table"
    )
    with_defaults = requests.fillna(
        {"symbol": ALL_SYMBOLS, "from_year": FIRST_YEAR, "to_year": LAST_YEAR}
    )
    joined = lookup_join(
        lookup_join(with_defaults, known_tables, ["table_name"], "left"),
        spans,
        ["table_name", "symbol"],
        "left",
    )
    validated = joined.selectExpr(
        *requests.columns,
        """CASE
            WHEN from_year > to_year THEN 'reversed_years'
            WHEN known_table IS NULL THEN 'unknown_table'
            WHEN spans IS NULL THEN 'unknown_symbol'
            WHEN from_year > array_max(spans.closes) OR to_year < array_min(spans.opens) THEN 'outside_coverage'
            ELSE 'ok'
        END AS status""",
        "IF(status = 'ok', filter(spans, span -> span.opens <= to_year AND span.closes >= from_year), NULL) AS hits",
    )
    overlap_years_sql = (
        "least(hit.closes, to_year) - greatest(hit.opens, from_year) + 1"
    )
    return validated.selectExpr(
        *requests.columns,
        "status",
        "aggregate(hits.symbols, 0L, (total, symbols) -> total + symbols) AS symbols",
        f"aggregate(hits, 0L, (total, hit) -> total + hit.symbols * ({overlap_years_sql})) AS symbol_years",
        "array_min(transform(hits.opens, opens -> greatest(opens, from_year))) AS first_year",
        "array_max(transform(hits.closes, closes -> least(closes, to_year))) AS last_year",
    )


def load_counts(bronze: DataFrame) -> DataFrame:
    """Count bronze rows per table, series and load date, along with series and table totals."""
    loads = bronze.groupBy(
        table_name(F.lit(BRONZE), "type").alias("table_name"), *SERIES_KEYS, "load_date"
    )
    loads = materialize(loads.agg(F.count("*").alias("load_rows")), "load-counts")
    table_totals = loads.groupBy("table_name").agg(
        F.expr("sum(load_rows) AS table_rows"),
        F.expr("count(DISTINCT load_date) AS table_loads"),
    )
    # Each series has one row per load date here, so the window partitions are small.
    series_rows = F.sum("load_rows").over(
        Window.partitionBy("table_name", *SERIES_KEYS)
    )
    return lookup_join(
        loads.withColumn("series_rows", series_rows), table_totals, ["table_name"]
    )
