"""Test that splitting long series into blocks does not change operator results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import (
    assert_same_rows,
    collect_column,
    physical_plan,
    series,
    collect_tuples,
)

from wickline.operators import (
    association,
    calendars,
    diagnostics,
    indicators,
    joins,
    layout,
    panels,
    performance,
    quality,
    rows,
    signals,
)
from wickline.operators.blocks import add_row_numbers
from wickline.operators.bracket import bracket_positions
from wickline.operators.joins import lookup_join
from wickline.operators.layout import Layout
from wickline.scratch import materialize

KEYS = ["symbol"]
BLOCK_ROWS = 70


@pytest.fixture(scope="module")
def closes(spark):
    """Return two long and three short series with repeated values, where nulls in `predicted` span whole blocks."""
    rng = np.random.default_rng(7)
    sizes = {"hot": 1500, "warm": 900, "short": 60, "pair": 2, "single": 1}
    random_walks = {
        name: np.round(100 * np.exp(np.cumsum(rng.normal(0, 0.01, size))), 1)
        for name, size in sizes.items()
    }
    close_with_gaps = F.expr(
        "IF(day(datetime) IN (1, 5, 6, 16) OR minute(datetime) + hour(datetime) = 30, NULL, close)"
    )
    extra_cols = {
        "predicted": close_with_gaps,
        "signal": F.expr("int(pmod(hash(datetime), 3) - 1)"),
        "frequency": F.lit("15min"),
    }
    return materialize(
        series(spark, **random_walks).withColumns(extra_cols).repartition(3), "closes"
    )


@pytest.fixture(scope="module")
def whole(closes):
    return Layout.measure(closes, KEYS, block_rows=10_000)


@pytest.fixture(scope="module")
def split(closes):
    return Layout.measure(closes, KEYS, BLOCK_ROWS)


LONG_GAP_EXPR = "IF(day(datetime) BETWEEN 2 AND 14, NULL, close)"
OPERATORS = {
    "momentum": indicators.momentum,
    "changes": indicators.changes,
    "rsi": lambda df, by: indicators.rsi(df, by, 14),
    "moving_averages": lambda df, by: indicators.moving_averages(
        df, by, [3, 37], "predicted"
    ),
    "ema": lambda df, by: indicators.ema(df, by, 2),
    "ema_across_gaps": lambda df, by: indicators.ema(
        df.withColumn("close", F.expr(LONG_GAP_EXPR)), by, 2
    ),
    "trix": lambda df, by: indicators.trix(df, by, 3),
    "turning_points": indicators.peaks_and_troughs,
    "crossovers": indicators.crossovers,
    "rsi_trend": signals.rsi_trend,
    "trix_wave": lambda df, by: signals.trix_wave_variants(df, by, 3),
    "direction": signals.direction,
    "bracket": lambda df, by: bracket_positions(df.drop("signal"), by),
    "equity_curve": performance.equity_curve,
    "fill_forward": lambda df, by: calendars.fill_forward(df, by, ["predicted"]),
    "fill_backward": lambda df, by: calendars.fill_backward(df, by, ["predicted"]),
    "lead_label": lambda df, by: panels.lead_label(df, by, 100),
    "split_at_row": lambda df, by: rows.split_at_row(df, by, 592),
    "quartiles": lambda df, by: quality.exact_quartiles(
        df, by, ["close", "predicted", "signal"]
    ),
    "cadence": quality.cadence,
    "histogram": lambda df, by: diagnostics.histogram(df, by, "predicted"),
    "error_tests": lambda df, by: diagnostics.error_tests(df, by, "predicted"),
    "shapiro_wilk": lambda df, by: diagnostics.shapiro_wilk(df, by, "close"),
    "hex_counts": lambda df, by: association.hex_counts(df, by, "predicted", "signal"),
}
SIGNAL_OPERATORS = {"rsi_trend", "direction"}


@pytest.mark.parametrize("name", OPERATORS)
def test_split_result_matches_unsplit_result(closes, whole, split, name):
    df = closes.drop("signal") if name in SIGNAL_OPERATORS else closes
    expected = OPERATORS[name](df, whole).toArrow()
    assert expected.num_rows
    assert_same_rows(OPERATORS[name](df, split), expected, tolerance=1e-10)


@pytest.mark.parametrize("named_series", [0, 2, 32])
def test_only_long_series_are_split_regardless_of_named_series_limit(
    closes, whole, monkeypatch, named_series
):
    monkeypatch.setattr(layout, "NAMED_SERIES", named_series)
    parts = Layout.measure(closes, KEYS, BLOCK_ROWS).parts(closes)
    assert [
        collect_tuples(part_df.groupBy("symbol").count()) for part_df, _ in parts
    ] == [
        [("pair", 2), ("short", 60), ("single", 1)],
        [("hot", 1500), ("warm", 900)],
    ]
    assert whole.all_short


def test_rows_with_null_key_are_preserved(closes, whole):
    null_key_df = closes.withColumn("symbol", F.nullif("symbol", F.lit("hot")))
    curves = (
        performance.equity_curve(null_key_df, by)
        for by in (Layout.measure(null_key_df, KEYS, BLOCK_ROWS), whole)
    )
    assert_same_rows(*curves)


def test_block_size_is_bounded_by_block_rows_plus_overlap(closes, split):
    blocks = split.split(closes, before=10, after=2)
    assert (
        blocks.rows.groupBy(*blocks.group).count().agg(F.max("count")).first()[0]
        == BLOCK_ROWS + 12
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df, count = add_row_numbers(
        spark.range(60_000).selectExpr("md5(string(id)) AS name"), ["name"], "number"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert count == 60_000 and collect_column(numbered_df, "number", "name") == list(
        range(60_000)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, closes, split, monkeypatch, how
):
    lookup_df = (
        closes.filter("symbol != 'warm'")
        .groupBy("symbol")
        .agg(F.max("close").alias("top"))
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    joined_df = lookup_join(closes, lookup_df, split, how)
    assert layout.SALT_COLUMN in physical_plan(joined_df)
    assert_same_rows(joined_df, closes.join(lookup_df, KEYS, how))


@pytest.mark.parametrize(
    "name, total, is_salted",
    [
        ("symbol", "max(close)", False),
        ("repeat(symbol, 2000)", "max(close)", True),
        ("symbol", "array(1)", True),
    ],
)
def test_join_to_few_aggregates_is_salted_when_rows_may_be_wide(
    closes, monkeypatch, name, total, is_salted
):
    monkeypatch.setattr(layout, "MOST_BROADCAST_BYTES", 400)
    keyed_df = closes.withColumn("symbol", F.expr(name))
    totals_df = materialize(
        keyed_df.groupBy("symbol").agg(F.expr(total).alias("total")), "totals"
    )
    joined_df = Layout.measure(keyed_df, KEYS, BLOCK_ROWS).attach(keyed_df, totals_df)
    assert (layout.SALT_COLUMN in physical_plan(joined_df)) == is_salted
    assert joined_df.count() == keyed_df.join(totals_df, KEYS).count()


def test_fan_out_join_matches_inner_join_and_distributes_hot_key(
    spark, closes, monkeypatch
):
    monkeypatch.setattr(joins, "configured_block_rows", lambda _: 400)
    recipients_df = spark.range(40).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'hot' WHEN id < 39 THEN 'short' END AS symbol"
    )
    joined_df = joins.fan_out_join(closes, recipients_df, KEYS)
    assert_same_rows(joined_df, recipients_df.join(closes, KEYS))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_empty_input_returns_empty_result(closes):
    assert performance.backtest(
        closes.filter(F.col("close") > math.inf), KEYS
    ).isEmpty()
