"""Test helpers for building small DataFrames, running reference SQL and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.plans import definitions

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def bar_time(index: int) -> datetime:
    return START + index * timedelta(minutes=15)


def table(
    spark: SparkSession,
    schema: str | Mapping[str, str],
    rows: Iterable[Sequence | Mapping],
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(
        schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def series(
    spark: SparkSession,
    column: str = "close",
    **values_by_symbol: Sequence[float | None],
) -> DataFrame:
    """Create a DataFrame with one 15-minute time series per keyword argument, using the keyword as the symbol."""
    rows = (
        (symbol, bar_time(index), value)
        for symbol, values in values_by_symbol.items()
        for index, value in enumerate(values)
    )
    return table(spark, f"symbol string, datetime timestamp, {column} double", rows)


def silver_bar(
    symbol: str, ts: datetime, close: float | None = 1.0, **overrides
) -> dict:
    date_parts = {
        "date": ts.date(),
        "time": f"{ts:%H:%M:%S}",
        "year": ts.year,
        "month": ts.month,
        "day": ts.day,
    }
    key_fields = {
        "symbol": symbol,
        "base_currency": "USD",
        "type": "cryptos",
        "frequency": "15min",
        "datetime": ts,
    }
    return (
        key_fields
        | date_parts
        | {"close": close, "audit_time": date(2024, 9, 1)}
        | overrides
    )


def bronze_bar(
    symbol: str, ts: datetime | None, close: float | None = 1.0, **overrides
) -> dict:
    metadata = {
        "asset_type": "cryptos",
        "origin": "ApiOHLC",
        "load_date": date(2024, 9, 22),
    }
    return (
        {"symbol": symbol, "datetime": ts, "close": close, "year": ts and ts.year}
        | metadata
        | overrides
    )


def page(
    page_id: int, feed: str, body: str | None, symbol: str = "AAA", **overrides
) -> dict:
    metadata = {
        "source": "provider",
        "asset_type": "forex",
        "base_currency": "USD",
        "fetched_at": bar_time(page_id),
    }
    return (
        {"page_id": page_id, "feed": feed, "body": body, "symbol": symbol}
        | metadata
        | overrides
    )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return df.orderBy(*(order_by or ("datetime",))).toArrow()[column].to_pylist()


def _to_sorted_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow and sort by non-float columns first, so floating-point noise cannot reorder keyed rows."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        (field for field in arrow_table.schema if not pa.types.is_nested(field.type)),
        key=lambda field: pa.types.is_floating(field.type),
    )
    return (
        arrow_table.sort_by([(field.name, "ascending") for field in sort_fields])
        if sort_fields
        else arrow_table
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls last."""
    arrow_table = _to_sorted_arrow(df.select(*columns) if columns else df)
    return list(zip(*(values.to_pylist() for values in arrow_table.columns)))


def to_sorted_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order_by), ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns match in order and rows match in any order. Null and NaN are treated as distinct."""
    assert actual.schema.names == expected.schema.names
    actual = _to_sorted_arrow(actual)
    expected = _to_sorted_arrow(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.cast(actual_col.type).to_numpy(),
                tolerance,
                1e-11,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name}: {actual_col.combine_chunks().diff(expected_col.cast(actual_col.type).combine_chunks())[:300]}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@cache
def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, folder: str) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(definitions.sql(name), folder).to_pandas()


def read_csv_output(folder: Path, pattern: str) -> pd.DataFrame:
    """Read and concatenate the CSV files (with headers) in the subdirectories matching a glob pattern."""
    parts = [pd.read_csv(file) for file in folder.glob(f"{pattern}/*.csv")]
    return pd.concat(
        [part for part in parts if len(part)] or parts[:1], ignore_index=True
    )
