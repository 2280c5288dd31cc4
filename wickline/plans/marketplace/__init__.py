"""Model marketplace plans: catalog, user actions, evaluation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.jobs import evaluation, marketplace
from wickline.jobs.starter import answer_requests, train_starter_model
from wickline.models import scoring
from wickline.operators import catalog
from wickline.operators.rows import paginate
from wickline.schemas import MODEL_KEYS, MODEL_SIGNALS
from wickline.scratch import scratch_path
from wickline.sources import exports
from wickline.sources.bar_files import SAMPLE_FEATURES, decode_samples
from wickline.sources.model_store import ModelStore
from wickline.sources.tables import read_table


def _create_model_store(spark: SparkSession, tables: str) -> ModelStore:
    store = ModelStore(spark, scratch_path(spark, "model-store"))
    store.files.append(read_table(spark, tables, "model_files"))
    return store


def model_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List every published model version with its metadata and ratings."""
    return catalog.published_models(read_table(spark, tables, "model_files")).drop(
        "content"
    )


def search_models(spark: SparkSession, tables: str) -> DataFrame:
    """Search for trend models rated three or higher from users whose name contains "an", and return all pages."""
    matches = catalog.search(
        model_catalog(spark, tables), name="trend", user="an", min_rating=3
    )
    return paginate(
        matches.select(*MODEL_KEYS, "mean_rating"), [catalog.model_folder()]
    )


def publish_models(spark: SparkSession, tables: str) -> DataFrame:
    """Publish submitted versions and return each one's status and, if accepted, its evaluation job."""
    results = marketplace.register_submissions(
        _create_model_store(spark, tables), read_table(spark, tables, "model_actions")
    )
    return results.select("action_id", *MODEL_KEYS, "status", "job_name", "packages")


def delete_models(spark: SparkSession, tables: str) -> DataFrame:
    """Delete versions with their files and signals, and return the stored counts for each remaining version."""
    store = _create_model_store(spark, tables)
    store.signals.append(read_table(spark, tables, "model_signals"))
    marketplace.remove(store, read_table(spark, tables, "model_actions"))
    return catalog.count_stored_by_version(store.files.read(), store.signals.read())


def apply_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Store user votes and return every model's updated ratings, mean rating and stars."""
    rated = marketplace.rate(
        _create_model_store(spark, tables), read_table(spark, tables, "model_actions")
    )
    return rated.select(*MODEL_KEYS, "ratings", "new_votes", "mean_rating", "stars")


def catalog_merge_actions(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all publish, vote and delete actions into the catalog in chronological order and return it."""
    files, actions = (
        read_table(spark, tables, name) for name in ("model_files", "model_actions")
    )
    return marketplace.merge_action_log(scratch_path(spark, "catalog"), files, actions)


def evaluate_published_models(spark: SparkSession, tables: str) -> DataFrame:
    """Run the weekly evaluation and return the tagged signals of every published model with a known strategy."""
    files, bars = (
        read_table(spark, tables, name) for name in ("model_files", "silver_bars")
    )
    signals = evaluation.evaluate_models(files, bars, scratch_path(spark, "evaluation"))
    return signals.select(
        "datetime",
        "close",
        "signal",
        *MODEL_KEYS,
        "model_type",
        "symbol",
        "frequency",
        "base_currency",
    )


def marketplace_report(spark: SparkSession, tables: str) -> DataFrame:
    """List every published model with its rating, backtest result and risk metrics."""
    return evaluation.build_model_overview(
        read_table(spark, tables, "model_files"),
        read_table(spark, tables, "model_signals"),
    )


def marketplace_weekly_workflow(spark: SparkSession, tables: str) -> DataFrame:
    """Run the weekly workflow: apply user actions, evaluate the remaining models, and report backtest and risk metrics."""
    store = _create_model_store(spark, tables)
    store.signals.append(read_table(spark, tables, "model_signals"))
    actions, bars = (
        read_table(spark, tables, name) for name in ("model_actions", "silver_bars")
    )
    return marketplace.run_weekly_evaluation(
        store, actions, bars, scratch_path(spark, "marketplace")
    )


def signal_export_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Export every run's signals as CSV and read them back, adding each model's output folder."""
    path = scratch_path(spark, "signal-export")
    exports.write_run_csv(read_table(spark, tables, "model_signals"), path)
    folder = F.concat(catalog.model_folder(), F.lit("output")).alias("folder")
    return exports.read_csv(spark, path, MODEL_SIGNALS).select(folder, "*")


def score_request_bodies(spark: SparkSession, tables: str) -> DataFrame:
    """Score every logged prediction request with the two starter functions."""
    features = ("x0", "x1", "x2")
    scored = answer_requests(
        read_table(spark, tables, "sdk_calls"), scoring.starter_rule, features
    )
    return scoring.score(
        scored, scoring.starter_line, ["x0"], "linear_prediction"
    ).drop(*features)


def starter_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the starter classifier, holding out every fifth line, then reload it and classify the hold-out."""
    samples = decode_samples(
        read_table(spark, tables, "csv_lines").filter("folder = 'samples'")
    )
    classified = train_starter_model(
        samples, F.col("line_no") % 5 == 0, scratch_path(spark, "classifier")
    )
    return classified.drop(*SAMPLE_FEATURES)
