"""Check that every plan with a SQL definition returns the same rows as that SQL and has a scalable physical plan."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from support import (
    assert_same_rows,
    get_data_dir,
    run_reference_sql,
    physical_plan,
    run_sql,
    read_csv_output,
)

from wickline.operators.layout import BLOCK_ROWS_SETTING
from wickline.plans import all_plans, definitions
from wickline.schemas import MODEL_KEYS
from wickline.session import setting


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    """Write small, deliberately dirty tables with exact duplicates, conflicting duplicates and nulls."""
    data_dir = tmp_path_factory.mktemp("odd")
    value_columns = {
        "silver_bars": "close",
        "macro_bars": "close",
        "model_signals": "close",
        "model_forecasts": "predicted",
    }
    (data_dir / "trades.parquet").symlink_to(
        f"{get_data_dir('sf0.001')}/trades.parquet"
    )
    for name, column in value_columns.items():
        dirty_data_sql = f"""
            SELECT * REPLACE (if(hash(datetime) % 17 = 0, NULL, {column}) AS {column}) FROM {name}
            UNION ALL SELECT * FROM {name} WHERE hash(datetime) % 5 = 0
            UNION ALL SELECT * REPLACE ({column} * 0.99 AS {column}) FROM {name} WHERE hash(datetime) % 7 = 0"""
        pq.write_table(
            run_sql(dirty_data_sql, get_data_dir("sf0.001")),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name in all_plans() if name in definitions.names()]
)
def test_plan_matches_reference_sql(spark, tables, name, monkeypatch):
    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    captured_plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = all_plans()[name](spark, tables)
    for plan in (*captured_plans, physical_plan(result)):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
        )
    assert_same_rows(result, run_sql(definitions.sql(name), tables))


@pytest.mark.parametrize(
    "name",
    ["training_panel", "strategy_comparison", "bracket_signals", "stream_equity"],
)
def test_plan_matches_reference_sql_with_small_blocks_and_dirty_data(
    spark, odd_tables, name
):
    with setting(spark, BLOCK_ROWS_SETTING, "20"):
        assert_same_rows(
            all_plans()[name](spark, odd_tables),
            run_sql(definitions.sql(name), odd_tables),
        )


def test_weekly_report_matches_backtest_of_reference_signals(spark, tables, tmp_path):
    for source, name in {
        "weekly_models": "models",
        "weekly_signals": "model_signals",
    }.items():
        pq.write_table(
            run_sql(definitions.sql(source), tables), tmp_path / f"{name}.parquet"
        )
    join_keys = ", ".join(MODEL_KEYS)
    report_sql = f"""
        SELECT {join_keys}, symbol, published_by, votes, mean_rating,
            script IS NOT NULL AS evaluated, coalesce(bars, 0) AS bars,
            final_balance, total_return_pct, sharpe, sortino, win_ratio_pct, max_drawdown_pct
        FROM models
        LEFT JOIN ({definitions.sql("backtest_summary")}) USING ({join_keys})
        LEFT JOIN ({definitions.sql("risk_metrics")}) USING ({join_keys})"""
    assert_same_rows(
        all_plans()["marketplace_weekly_workflow"](spark, tables),
        run_sql(report_sql, str(tmp_path)),
    )


def test_problem_pages_are_reported(spark, tables, scratch):
    all_plans()["decode_candle_pages"](spark, tables)
    problems = run_reference_sql("feed_page_health", tables).query(
        "feed == 'candles' and status != 'ok'"
    )
    reported_counts = read_csv_output(
        scratch, "*/reports/problem_pages"
    ).status.value_counts()
    assert (
        reported_counts.to_dict()
        == problems.groupby("status").pages.sum().to_dict()
        != {}
    )


@pytest.mark.parametrize(
    "name", ["moving_averages_rsi", "rsi_trend_signals", "risk_metrics", "daily_equity"]
)
def test_short_series_use_one_shuffle_and_no_arrow_udfs(spark, tables, name):
    with setting(spark, BLOCK_ROWS_SETTING, str(10**9)):
        plan = physical_plan(all_plans()[name](spark, tables))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "Arrow" not in plan
    )
    assert "GreaterThan(close,0.0)" in plan and "volume" not in plan
