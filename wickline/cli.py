"""Command-line interface with one subcommand per job. Run `python -m wickline --help` to list them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs import (
    evaluation,
    loads,
    maintenance,
    marketplace,
    promotion,
    starter,
    workflows,
)
from wickline.jobs.reader import read_bars
from wickline.operators import catalog
from wickline.operators.coverage import ALL_SYMBOLS, FIRST_YEAR, LAST_YEAR
from wickline.operators.rows import paginate
from wickline.plans import all_plans
from wickline.schemas import (
    DAILY,
    INTRADAY,
    MODEL_KEYS,
    MODEL_SIGNALS,
    RATE_TYPES,
    to_ddl,
)
from wickline.session import build_session
from wickline.sources.bar_files import SAMPLE_FEATURES, read_samples
from wickline.sources.exports import read_csv
from wickline.sources.lake import Lake
from wickline.sources.model_store import ModelStore, scan_model_folder
from wickline.sources.tables import TABLE_SCHEMAS
from wickline.streaming.bars import stream_bars
from wickline.streaming.equity import stream_accounts
from wickline.streaming.promotion import stream_promotion

# Command parameters become CLI options. Parameters without a default are required.
OPTIONS = {
    "lake": {"help": "root folder of the lake"},
    "store": {"help": "root folder of the model store"},
    "pages": {"help": "Parquet table of landed provider responses"},
    "trades": {"help": "Parquet table of raw trades"},
    "actions": {"help": "Parquet table of marketplace actions"},
    "calls": {"help": "Parquet table of logged client requests"},
    "model": {"help": "folder of a saved classifier"},
    "source": {"help": "folder to read"},
    "cryptos": {"help": "folder of crypto bar files"},
    "indices": {"help": "folder of index bar files"},
    "tables": {"help": "folder of input tables"},
    "target": {"help": "folder in which the job keeps its results"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "checkpoint": {"help": "folder for the stream's progress"},
    "every": {
        "help": "batch interval such as '1 minute'; without it the stream ends when the inbox is drained"
    },
    "lateness_hours": {
        "type": float,
        "help": "how far behind the newest trade another may arrive",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day that the run stands for, yyyy-mm-dd",
    },
    "start": {"type": date.fromisoformat, "help": "first day, yyyy-mm-dd"},
    "end": {"type": date.fromisoformat, "help": "last day, yyyy-mm-dd"},
    "audit_date": {
        "type": date.fromisoformat,
        "help": "the day on which the batch was stored",
    },
    "bar_date": {"type": date.fromisoformat, "help": "the day of the batch's bars"},
    "hours": {"type": int, "help": "how far to look back"},
    "mode": {
        "choices": list(loads.CHART_MODES),
        "help": "three years back, or one day",
    },
    "asset_type": {"help": "cryptos, indices, forex or commodities"},
    "asset_types": {"nargs": "+", "help": "only these asset types"},
    "symbols": {"nargs": "+", "help": "only these symbols"},
    "frequencies": {"nargs": "+", "choices": [INTRADAY, DAILY]},
    "table": {"help": "a table name such as silver_t_cryptos"},
    "symbol": {"help": "one symbol instead of all"},
    "from_year": {"type": int},
    "to_year": {"type": int},
    "name": {"help": "text in the model's name"},
    "user": {"help": "text in the owner's name"},
    "owner": {"help": "exactly this owner"},
    "min_rating": {"type": int},
    "page": {"type": int, "help": "only this page, counted from 1"},
    "plan": {
        "choices": list(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
}
TABLE_OPTIONS = {
    "pages": "feed_pages",
    "trades": "trades",
    "actions": "model_actions",
    "calls": "sdk_calls",
}

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(job: Callable) -> Callable:
    COMMANDS[job.__name__.replace("_", "-")] = job
    return job


@command
def load_files(lake, source, asset_type, run_date):
    """Load historical crypto or index CSV files into bronze."""
    loads.load_bar_files(lake, {asset_type: source}, run_date)


@command
def load_charts(lake, pages, run_date, mode="daily"):
    """Load index bars from chart responses into bronze."""
    loads.load_charts(lake, pages, run_date, mode)


@command
def load_historic_rates(lake, pages, start, end, run_date, symbols=None):
    """Load full months of currency and commodity bars into bronze."""
    loads.load_historic_rates(lake, pages, start, end, run_date, symbols)


@command
def load_new_rates(
    lake,
    pages,
    run_date,
    hours=loads.RATE_LOOKBACK_HOURS,
    frequencies=(INTRADAY, DAILY),
    symbols=None,
):
    """Incrementally load new currency and commodity bars into bronze."""
    loads.load_new_rates(lake, pages, run_date, hours, frequencies, symbols)


@command
def refill_cryptos(lake, pages, trades, run_date):
    """Backfill each crypto's missing bronze bars from candles or trades."""
    loads.backfill_cryptos(lake, pages, trades, run_date)


@command
def promote_latest(lake, run_date, asset_types=None):
    """Promote the latest crypto or index load to silver."""
    promotion.promote_newest_load(lake, run_date, asset_types)


@command
def promote_rates(lake, run_date, hours=loads.RATE_LOOKBACK_HOURS, asset_types=None):
    """Promote new bars from recent currency and commodity loads to silver."""
    promotion.promote_recent_rates(lake, run_date, hours, asset_types)


@command
def promote_late(lake, run_date, asset_types=None):
    """Fill gaps in silver with late-arriving bars."""
    promotion.promote_late_bars(lake, run_date, asset_types)


@command
def rebuild_gold(lake, asset_types=None):
    """Rebuild the gold catalog from the stored tables."""
    return maintenance.rebuild_gold(lake, asset_types)


@command
def purge_batch(lake, table, audit_date, bar_date):
    """Remove an incorrectly loaded batch from a silver table."""
    maintenance.purge_batch(lake, table, audit_date, bar_date)


@command
def backfill(lake, cryptos, indices, pages, start, end, run_date):
    """Build bronze, silver and gold from historical files and provider responses."""
    return workflows.historic_backfill(
        lake, {"cryptos": cryptos, "indices": indices}, pages, start, end, run_date
    )


@command
def daily_cryptos(lake, pages, trades, run_date):
    """Backfill and promote crypto bars, then update the catalog."""
    return workflows.run_daily_crypto_load(lake, pages, trades, run_date)


@command
def daily_rates(
    lake, pages, run_date, hours=loads.RATE_LOOKBACK_HOURS, asset_types=RATE_TYPES
):
    """Load and promote currency and commodity bars, then update the catalog."""
    return workflows.daily_rates(lake, pages, run_date, hours, asset_types)


@command
def info(lake):
    """Show the lake's gold catalog."""
    return lake.gold()


@command
def read(lake, table, symbol=ALL_SYMBOLS, from_year=FIRST_YEAR, to_year=LAST_YEAR):
    """Read stored bars by table, symbol and year range."""
    return read_bars(lake, table, symbol, from_year, to_year)


@command
def import_models(store, source):
    """Import the files under <source>/models that are not yet in the model store."""
    store.files.append(
        scan_model_folder(store.spark, source).join(store.files.read(), "path", "anti")
    )


@command
def register_models(store, actions):
    """Publish submitted model versions."""
    return marketplace.register_submissions(store, actions)


@command
def rate_models(store, actions):
    """Append a batch of votes to the models' ratings."""
    marketplace.rate(store, actions)


@command
def remove_models(store, actions):
    """Delete model versions with their files and signals."""
    marketplace.remove(store, actions)


@command
def merge_actions(store, actions, target):
    """Merge the action log into a persisted catalog."""
    return marketplace.merge_action_log(target, store.files.read(), actions)


@command
def search_models(store, name="", user="", min_rating=0, owner=None, page=None):
    """Search the model catalog."""
    results = catalog.search(
        catalog.published_models(store.files.read()), name, user, min_rating, owner
    )
    return paginate(
        results.select(*MODEL_KEYS, "symbol", "mean_rating"),
        [catalog.model_folder()],
        page=page,
    )


@command
def evaluate_models(
    store,
    lake,
    target,
    start=evaluation.EVALUATION_START,
    end=evaluation.EVALUATION_END,
):
    """Run every published model's strategy and export its signals."""
    bars = lake.silver_between(start, end + timedelta(days=1))
    evaluation.evaluate_models(store.files.read(), bars, target, start, end)


@command
def report_models(store, target):
    """Show each model's rating and backtest results, using the signals exported to <target>."""
    signals = read_csv(store.spark, f"{target}/signals", MODEL_SIGNALS)
    return evaluation.build_model_overview(store.files.read(), signals)


@command
def weekly_marketplace(
    store,
    actions,
    lake,
    target,
    start=evaluation.EVALUATION_START,
    end=evaluation.EVALUATION_END,
):
    """Apply user actions, evaluate the remaining models and report the results."""
    bars = lake.silver_between(start, end + timedelta(days=1))
    return marketplace.run_weekly_evaluation(store, actions, bars, target, start, end)


@command
def train_classifier(spark, source, model):
    """Train the starter classifier on CSV samples with a header row, using an 80/20 train/test split."""
    is_holdout = F.pmod(F.xxhash64(*SAMPLE_FEATURES), F.lit(100)) < 20
    return starter.train_starter_model(read_samples(spark, source), is_holdout, model)


@command
def score_requests(calls, model):
    """Score logged prediction requests with a saved classifier."""
    return starter.answer_requests(calls, PipelineModel.load(model), SAMPLE_FEATURES)


@command
def stream_trades(spark, inbox, target, checkpoint, lateness_hours=96.0, every=None):
    """Aggregate a stream of trades into bars."""
    stream_bars(
        spark, inbox, target, checkpoint, timedelta(hours=lateness_hours), every=every
    ).awaitTermination()


@command
def stream_loads(lake, inbox, checkpoint, run_date, every=None):
    """Promote a stream of bronze loads to silver."""
    stream_promotion(lake, inbox, checkpoint, run_date, every).awaitTermination()


@command
def stream_signals(spark, inbox, target, checkpoint, every=None):
    """Update each model run's account balance from a stream of signals."""
    stream_accounts(spark, inbox, target, checkpoint, every).awaitTermination()


@command
def run(spark, plan, tables):
    """Run a predefined plan on a folder of input tables."""
    return all_plans()[plan](spark, tables)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickline", description="Market-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=parameter.default,
                    **OPTIONS[parameter.name],
                )
        subparser.add_argument(
            "--output",
            help="write any result to this new Parquet folder instead of showing it",
        )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    def resolve_argument(name: str) -> object:
        if name == "spark":
            return spark
        value = getattr(args, name)
        if name in TABLE_OPTIONS:
            return spark.read.schema(
                to_ddl(TABLE_SCHEMAS[TABLE_OPTIONS[name]])
            ).parquet(value)
        storage_class = {"lake": Lake, "store": ModelStore}.get(name)
        return storage_class(spark, value) if storage_class else value

    job = COMMANDS[args.command]
    result = job(*map(resolve_argument, inspect.signature(job).parameters))
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    execute(build_session(), args)
