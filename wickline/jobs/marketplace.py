"""Apply user actions to the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import Instant
from wickline.jobs import evaluation
from wickline.operators import catalog
from wickline.schemas import (
    MODEL_KEYS,
    MODEL_ACTIONS,
    MODEL_SIGNALS,
    SERIES_KEYS,
    conform,
)
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.exports import read_csv
from wickline.sources.model_store import ModelStore
from wickline.sources.replacement import VersionedTable
from wickline.sources.tables import read_or_empty

LEADERBOARD_SCHEMA = {
    **dict.fromkeys((*MODEL_KEYS, "symbol"), "string"),
    **dict.fromkeys(("published_by", "votes", "rating_sum"), "bigint"),
}
APPLIED_ACTIONS_SCHEMA = {"action_id": "bigint", "version": "int"}


def register_submissions(store: ModelStore, actions: DataFrame) -> DataFrame:
    """Store the valid submissions and return the status of every submission. Existing versions are never modified."""
    reviewed_df = materialize(
        catalog.review_submissions(actions, store.files.read()), "submissions"
    )
    accepted_df = reviewed_df.filter("status = 'accepted'")
    if not accepted_df.isEmpty():
        store.files.append(catalog.build_submission_files(accepted_df))
    return reviewed_df


def _remove_versions(store: ModelStore, versions: DataFrame) -> None:
    versions_to_remove = materialize(versions, "versions")
    folders = versions_to_remove.select(catalog.model_folder().alias("path"))
    run_concurrently(
        store.spark,
        lambda: store.files.rewrite(
            folders,
            lambda df: catalog.exclude_versions(
                catalog.with_version_columns(df), versions_to_remove
            ),
        ),
        lambda: store.signals.rewrite(
            versions_to_remove,
            lambda df: catalog.exclude_versions(df, versions_to_remove),
        ),
    )


def remove(store: ModelStore, actions: DataFrame) -> None:
    """Remove the files and signals of every deleted version from the store."""
    _remove_versions(store, catalog.deleted_versions(actions))


def rate(store: ModelStore, actions: DataFrame) -> DataFrame:
    """Append a batch of votes to the stored metadata and return all models. Votes already applied are skipped."""
    store.files.undo_unfinished()
    files = store.files.read()
    new_actions = actions.join(
        files.select(F.explode("vote_ids").alias("action_id")), "action_id", "anti"
    )
    rated_models = materialize(
        catalog.add_ratings(catalog.published_models(files), new_actions), "rated"
    )
    updates = catalog.build_rated_metadata(rated_models)

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        merged_df = updates.join(
            existing_df.selectExpr(
                "path", "coalesce(vote_ids, array()) AS earlier"
            ).distinct(),
            "path",
        )
        merged_df = merged_df.withColumn(
            "vote_ids", F.concat("earlier", "vote_ids")
        ).drop("earlier")
        return existing_df.join(updates, "path", "anti").unionByName(merged_df)

    store.files.rewrite(updates, apply_updates)
    return rated_models.drop("vote_ids")


def merge_action_log(folder: str, files: DataFrame, actions: DataFrame) -> DataFrame:
    """Merge the action log into the catalog stored in `folder`, initializing it from `files` on the first run.

    Each catalog version records the actions it applied, so the full log can be replayed safely.
    Late-arriving actions are applied after those already merged.
    """
    spark = actions.sparkSession
    leaderboard = VersionedTable(spark, f"{folder}/standings", LEADERBOARD_SCHEMA)
    version = leaderboard.latest()
    current_state = (
        leaderboard.read(version)
        if version >= 0
        else catalog.to_catalog_state(catalog.published_models(files))
    )
    applied_actions = read_or_empty(
        spark, f"{folder}/applied", APPLIED_ACTIONS_SCHEMA
    ).filter(f"version <= {version}")
    pending_actions = actions.join(applied_actions, "action_id", "anti")
    pending_actions.select("action_id").write.mode("overwrite").parquet(
        f"{folder}/applied/version={version + 1}"
    )
    leaderboard.write(
        catalog.merge_actions(current_state, pending_actions), version + 1
    )
    return (
        leaderboard.read(version + 1)
        .withColumn("mean_rating", F.try_divide("rating_sum", "votes"))
        .drop("rating_sum")
    )


def _sync_store_with_catalog(
    store: ModelStore, models: DataFrame, actions: DataFrame, journal_path: str
) -> DataFrame:
    """Sync the store with the versions in a merged catalog, and return the submissions that published them.

    Delete and publish actions are journaled only after the store reflects them. Until then, they are safe to retry.
    """
    applied_actions = read_or_empty(store.spark, journal_path, MODEL_ACTIONS)
    pending_actions = materialize(
        actions.filter("kind IN ('publish', 'delete')").join(
            applied_actions, "action_id", "anti"
        ),
        "pending",
    )
    accepted_ids = models.selectExpr("published_by AS action_id").dropna()
    new_submissions = pending_actions.join(accepted_ids, "action_id", "semi")
    _remove_versions(
        store,
        catalog.deleted_versions(pending_actions).union(
            new_submissions.select(*MODEL_KEYS)
        ),
    )
    store.files.append(
        catalog.build_submission_files(new_submissions).join(
            store.files.read(), "path", "anti"
        )
    )
    conform(pending_actions, MODEL_ACTIONS).write.mode("append").parquet(journal_path)
    return read_or_empty(store.spark, journal_path, MODEL_ACTIONS).join(
        accepted_ids, "action_id", "semi"
    )


def run_weekly_evaluation(
    store: ModelStore,
    actions: DataFrame,
    bars: DataFrame,
    folder: str,
    start: Instant = evaluation.EVALUATION_START,
    end: Instant = evaluation.EVALUATION_END,
) -> DataFrame:
    """Merge the action log, evaluate the remaining models, and return each with its rating, backtest and risk metrics.

    The catalog and the exported signals are stored in `folder`. Models flagged `evaluated` are backtested on their
    strategy's signals, and all others on the signals in the store. A republished version inherits no previous state.
    An interrupted run is safe to retry: no action is applied twice.
    """
    store.files.undo_unfinished()
    models = merge_action_log(f"{folder}/catalog", store.files.read(), actions)
    submissions = _sync_store_with_catalog(
        store, models, actions, f"{folder}/catalog/journal"
    )

    scripts = list(evaluation.STRATEGIES)
    script_col = F.when(F.col("script_file").isin(scripts), F.col("script_file")).alias(
        "script"
    )
    preexisting_models = evaluation.with_scripts(store.files.read(), scripts)
    preexisting_models = preexisting_models.join(
        models.filter("published_by IS NULL"), list(MODEL_KEYS), "semi"
    )
    model_scripts = materialize(
        preexisting_models.unionByName(
            submissions.select(*MODEL_KEYS, "model_type", *SERIES_KEYS, script_col)
        ),
        "models",
    )
    evaluation.evaluate_stored_models(model_scripts, bars, folder, start, end)

    evaluated_versions = model_scripts.filter("script IS NOT NULL").select(*MODEL_KEYS)
    stored_signals = catalog.exclude_versions(store.signals.read(), evaluated_versions)
    signals = read_csv(store.spark, f"{folder}/signals", MODEL_SIGNALS).unionByName(
        stored_signals
    )
    evaluated_flags = model_scripts.selectExpr(
        *MODEL_KEYS, "script IS NOT NULL AS evaluated"
    )
    positions = materialize(
        signals.select(*MODEL_KEYS, "datetime", "close", "signal"), "positions"
    )
    return evaluation.with_backtests(
        models.join(evaluated_flags, list(MODEL_KEYS), "left").fillna(
            {"evaluated": False}
        ),
        positions,
    )
