"""Client API for reading the lake by table, symbol and year range, validated against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import parse_time
from wickline.operators.coverage import ALL_SYMBOLS, FIRST_YEAR, LAST_YEAR
from wickline.sources.lake import Lake


def read_bars(
    lake: Lake,
    table: str,
    symbol: str = ALL_SYMBOLS,
    from_year: int = FIRST_YEAR,
    to_year: int = LAST_YEAR,
) -> DataFrame:
    """Read the rows for one symbol, or all symbols, in an inclusive year range.

    Raises ValueError for a reversed year range, an unknown table or symbol, or a range entirely outside the coverage.
    The result is lazy, and reads from silver scan only the requested partitions.
    """
    if from_year > to_year:
        raise ValueError(f"reversed years: {from_year} is after {to_year}")
    symbol_filter = F.lit(True) if symbol == ALL_SYMBOLS else F.col("symbol") == symbol
    series_count, first_year, last_year = (
        lake.gold()
        .filter(F.col("table_name") == table)
        .agg(
            F.count("*"),
            F.min(F.when(symbol_filter, F.year("init_datetime"))),
            F.max(F.when(symbol_filter, F.year("end_datetime"))),
        )
        .first()
    )
    if not series_count:
        raise ValueError(f"unknown table {table!r}")
    if first_year is None:
        raise ValueError(f"unknown symbol {symbol!r} in {table}")
    if from_year > last_year or to_year < first_year:
        raise ValueError(
            f"{from_year} to {to_year} is outside the coverage, {first_year} to {last_year}"
        )
    df = lake.table(table)
    year_col = F.col("year") if "year" in df.columns else F.year(parse_time("datetime"))
    return df.filter(symbol_filter & year_col.between(from_year, to_year))
