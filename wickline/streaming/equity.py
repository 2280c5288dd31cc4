"""Streaming updates of each model run's balance, peak and drawdown from incoming signals.

State is stored in a table with one row per run, and each micro-batch is merged into it using the batch operators.
Unlike a stateful function keyed by run, this can still split a skewed run across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.numbers import zero_if_negligible
from wickline.operators.layout import Layout
from wickline.operators.performance import INITIAL_BALANCE, clean_signals, equity_curve
from wickline.schemas import MODEL_KEYS, MODEL_SIGNALS
from wickline.scratch import materialize
from wickline.streaming import read_input_stream, start
from wickline.streaming.revisions import DEFAULT_DELTA_SLOTS, MergeOnReadTable

ACCOUNTS = {
    **dict.fromkeys(MODEL_KEYS, "string"),
    "bars": "bigint",
    "last_datetime": "timestamp",
    "last_close": "double",
    "last_signal": "int",
    **dict.fromkeys(("balance", "peak", "max_drawdown"), "double"),
}
ACCOUNT_BUCKETS = 64


def _open_account_table(
    spark: SparkSession, path: str, num_slots: int = DEFAULT_DELTA_SLOTS
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        path,
        ACCOUNTS,
        MODEL_KEYS,
        F.pmod(F.hash(*MODEL_KEYS), ACCOUNT_BUCKETS),
        num_slots,
    )


def update_accounts(
    accounts: DataFrame, signals: DataFrame, initial_balance: float = INITIAL_BALANCE
) -> DataFrame:
    """Apply a batch of signals to the accounts. Signals at or before their run's last processed bar are ignored."""
    layout = Layout.measure(signals, MODEL_KEYS)
    incoming_signals = layout.salted_join(
        clean_signals(signals, layout),
        accounts.select(*MODEL_KEYS, "last_datetime"),
        "left",
    )
    new_signals = incoming_signals.filter(
        "last_datetime IS NULL OR datetime > last_datetime"
    ).drop("last_datetime")
    last_bars = accounts.selectExpr(
        *MODEL_KEYS,
        "last_datetime AS datetime",
        "last_close AS close",
        "last_signal AS signal",
    )
    # Resume each run from its last bar, with portfolio values normalized to its balance at that bar.
    curve = equity_curve(new_signals.unionByName(last_bars), layout, initial=1.0)
    batch_stats = curve.groupBy(*MODEL_KEYS).agg(
        F.expr("count(*) AS steps"),
        F.expr("max(struct(datetime, close, signal, portfolio_value)) AS last"),
        F.expr("max(portfolio_value) AS high"),
        F.expr("min(portfolio_value) AS low"),
        F.expr("min(drawdown) AS dip"),
    )
    joined = batch_stats.join(accounts, list(MODEL_KEYS), "left").fillna(
        {"bars": 1, "balance": initial_balance, "peak": initial_balance}
    )
    return joined.select(
        *MODEL_KEYS,
        F.expr("bars + steps - 1 AS bars"),
        *(
            F.col(f"last.{name}").alias(f"last_{name}")
            for name in ("datetime", "close", "signal")
        ),
        F.expr("balance * last.portfolio_value AS balance"),
        F.expr("greatest(peak, balance * high) AS peak"),
        zero_if_negligible(
            F.expr("least(max_drawdown, dip, balance * low / peak - 1)")
        ).alias("max_drawdown"),
    )


def stream_accounts(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
    compact_every: int = DEFAULT_DELTA_SLOTS,
) -> StreamingQuery:
    """Upsert accounts for only the runs in each micro-batch. Already processed bars are skipped, so replays are idempotent."""

    def upsert_batch(signals: DataFrame, batch_id: int) -> None:
        account_table = _open_account_table(
            signals.sparkSession, table_path, compact_every
        )
        active_accounts = account_table.read_for(batch_id).join(
            signals.select(*MODEL_KEYS).distinct(), list(MODEL_KEYS), "semi"
        )
        account_table.write(
            update_accounts(
                (
                    materialize(active_accounts, "accounts")
                    if batch_id
                    else active_accounts
                ),
                signals,
            ),
            batch_id,
        )

    return start(
        read_input_stream(spark, input_path, MODEL_SIGNALS),
        upsert_batch,
        checkpoint_path,
        every,
    )


def read_current_accounts(spark: SparkSession, table_path: str) -> DataFrame:
    return _open_account_table(spark, table_path).read()
