"""The marketplace catalog of published model versions, and the publish, rate and delete actions on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import json_values
from wickline.functions.text import clean_comma_list, is_null_or_empty
from wickline.operators.joins import lookup_join, filter_new_keys
from wickline.operators.rows import first_row_per_key
from wickline.schemas import MODEL_KEYS, SERIES_KEYS, to_ddl
from wickline.scratch import materialize

METADATA_FILE = "metadata.json"
SCRIPT_EXTENSIONS = (".py", ".ipynb")
# Maps catalog columns to metadata JSON keys. The metadata format spells frequency as "frecuency".
METADATA_KEYS = {
    "description": "description",
    "model_type": "model_type",
    "symbol": "symbol",
    "base_currency": "base_currency",
    "frequency": "frecuency",
    "requirements": "requirements",
}
RULE_BASED = "SCRIPTING"
REQUIRED_FIELDS = (
    *MODEL_KEYS,
    "description",
    "model_type",
    *SERIES_KEYS,
    "script_file",
)
# The client library is preinstalled in evaluation jobs, so it is excluded from their packages.
CLIENT_PACKAGE = "lakesdk"

_IS_VALID_VOTE = "kind = 'rate' AND rating BETWEEN 1 AND 5"
_ACTION_ORDER = "struct(acted_at, action_id)"


def model_folder() -> Column:
    """Return the folder path of a model version, with a trailing slash."""
    return F.concat_ws("/", F.lit("models"), *MODEL_KEYS, F.lit(""))


def with_version_columns(files: DataFrame) -> DataFrame:
    """Parse `path` into the model key columns and the relative path `file`; all null outside a version folder."""
    with_parts = files.withColumn("_parts", F.split("path", "/", 5))
    part_sql = "IF(size(_parts) = 5 AND _parts[0] = 'models', _parts[{}], NULL)"
    version_cols = {
        name: F.expr(part_sql.format(index))
        for index, name in enumerate((*MODEL_KEYS, "file"), start=1)
    }
    return with_parts.withColumns(version_cols).drop("_parts")


def with_rating_summary(models: DataFrame) -> DataFrame:
    """Add `mean_rating` and its integer part `stars`, both null for unrated models."""
    mean = F.expr(
        "try_divide(aggregate(ratings, 0L, (total, rating) -> total + rating), size(ratings))"
    )
    return models.withColumn("mean_rating", mean).withColumn(
        "stars", F.expr("int(mean_rating)")
    )


def _filter_by_suffix(files: DataFrame, *suffixes: str) -> DataFrame:
    """Return the top-level files of each version folder whose path ends with one of `suffixes`."""
    candidates = files.filter(
        " OR ".join(f"endswith(path, '{suffix}')" for suffix in suffixes)
    )
    return with_version_columns(candidates).filter("NOT contains(file, '/')")


def published_models(files: DataFrame) -> DataFrame:
    """Return one row per version with parseable metadata and a script at its top level; `content` is the raw JSON."""
    versions_with_script = (
        _filter_by_suffix(files, *SCRIPT_EXTENSIONS).select(*MODEL_KEYS).distinct()
    )
    metadata_files = _filter_by_suffix(files, f"/{METADATA_FILE}").join(
        versions_with_script, list(MODEL_KEYS), "semi"
    )
    schema = to_ddl(
        {
            **dict.fromkeys((*METADATA_KEYS.values(), "ratings"), "variant"),
            "_corrupt_record": "string",
        }
    )
    parsed = metadata_files.withColumn(
        "metadata", json_values.parse_with_pushdown_barrier("content", schema)
    )
    ratings = F.transform(
        json_values.as_list("metadata.ratings"),
        lambda rating: json_values.as_number(rating, "int"),
    )
    models = parsed.filter(
        "metadata IS NOT NULL AND metadata._corrupt_record IS NULL"
    ).select(
        *MODEL_KEYS,
        *(
            json_values.as_text(f"metadata.{key}").alias(name)
            for name, key in METADATA_KEYS.items()
        ),
        F.coalesce(F.array_compact(ratings), F.array()).alias("ratings"),
        "content",
    )
    return with_rating_summary(models)


def search(
    models: DataFrame,
    name: str = "",
    user: str = "",
    min_rating: int = 0,
    owner: str | None = None,
) -> DataFrame:
    """Filter models by case-insensitive substrings of the model name and username, and by `min_rating`.

    The mean rating is rounded half to even, and treated as 0 for unrated models.
    `owner` additionally requires an exact username match.
    """
    matches = models.filter(
        F.lower("model_name").contains(F.lower(F.lit(name)))
        & F.lower("username").contains(F.lower(F.lit(user)))
        & (F.expr("bround(coalesce(mean_rating, 0D))") >= min_rating)
    )
    return matches if owner is None else matches.filter(F.col("username") == owner)


def _is_complete() -> Column:
    has_missing_field = is_null_or_empty("model_file") & ~F.col(
        "model_type"
    ).eqNullSafe(RULE_BASED)
    for name in REQUIRED_FIELDS:
        has_missing_field |= is_null_or_empty(name)
    return ~has_missing_field


def review_submissions(actions: DataFrame, files: DataFrame) -> DataFrame:
    """Validate publish actions and add a `status`: incomplete, exists or accepted.

    Accepted submissions also get the `job_name` and `packages` of their evaluation job.
    """
    submissions = actions.filter("kind = 'publish'").withColumns(
        {"complete": _is_complete(), "folder": model_folder()}
    )
    # Names may contain slashes, so every parent folder at or below the version level counts as existing.
    folders_sql = "transform(sequence(4, size(split(path, '/')) - 1), depth -> substring_index(path, '/', depth) || '/')"
    existing_folders = (
        with_version_columns(files)
        .filter("file IS NOT NULL")
        .selectExpr(f"explode({folders_sql}) AS folder")
        .distinct()
    )
    earliest = (
        submissions.filter("complete")
        .groupBy(*MODEL_KEYS, "folder")
        .agg(F.expr(f"min({_ACTION_ORDER}).action_id AS action_id"))
    )
    accepted = earliest.join(existing_folders, "folder", "anti").selectExpr(
        "action_id", "true AS accepted"
    )
    review_cols = {
        "status": F.expr(
            "CASE WHEN accepted THEN 'accepted' WHEN complete THEN 'exists' ELSE 'incomplete' END"
        ),
        "job_name": F.when(
            F.col("accepted"), F.concat_ws("_", *MODEL_KEYS, F.lit("job"))
        ),
        "packages": F.when(
            F.col("accepted"), clean_comma_list("requirements", CLIENT_PACKAGE)
        ),
    }
    return (
        submissions.join(accepted, "action_id", "left")
        .withColumns(review_cols)
        .drop("complete", "folder", "accepted")
    )


def build_submission_files(accepted: DataFrame) -> DataFrame:
    """Build file records for new versions: metadata with empty ratings, and the paths of the uploaded files."""
    fields = [F.col(name).alias(key) for name, key in METADATA_KEYS.items()]
    metadata = F.to_json(
        F.struct(*fields, F.array().cast("array<int>").alias("ratings"))
    )
    file_names = F.array(
        F.lit(METADATA_FILE),
        "script_file",
        F.when(F.col("model_type") != RULE_BASED, F.col("model_file")),
    )
    return accepted.withColumn(
        "file", F.explode(F.array_distinct(F.array_compact(file_names)))
    ).select(
        F.concat(model_folder(), "file").alias("path"),
        F.col("acted_at").alias("modified_at"),
        F.when(F.col("file") == METADATA_FILE, metadata).alias("content"),
    )


def deleted_versions(actions: DataFrame) -> DataFrame:
    return actions.filter("kind = 'delete'").select(*MODEL_KEYS).distinct()


def exclude_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    return lookup_join(df, versions, MODEL_KEYS, "anti").select(df.columns)


def count_stored_by_version(files: DataFrame, signals: DataFrame) -> DataFrame:
    """Count the stored `files` and `signal_rows` per version."""
    version_files = (
        with_version_columns(files)
        .filter("file IS NOT NULL")
        .selectExpr(*MODEL_KEYS, "true AS is_file")
    )
    combined = version_files.unionByName(
        signals.selectExpr(*MODEL_KEYS, "false AS is_file")
    )
    return combined.groupBy(*MODEL_KEYS).agg(
        F.expr("count_if(is_file) AS files"),
        F.expr("count_if(NOT is_file) AS signal_rows"),
    )


def add_ratings(models: DataFrame, actions: DataFrame) -> DataFrame:
    """Append valid votes to each model's `ratings` in chronological order; add `new_votes` and `rated_at`.

    `vote_ids` lists their action ids. Votes are sorted and pre-aggregated by hour, so the task that builds a
    popular model's list receives arrays of numbers rather than a struct per vote.
    """
    hourly_votes = actions.filter(_IS_VALID_VOTE).groupBy(
        *MODEL_KEYS, F.date_trunc("hour", "acted_at")
    )
    hourly_votes = hourly_votes.agg(
        F.expr("max(acted_at) AS rated_at"),
        F.expr(
            "sort_array(collect_list(struct(acted_at, action_id, rating))).rating AS votes"
        ),
        F.expr("collect_list(action_id) AS vote_ids"),
    )
    votes = hourly_votes.groupBy(*MODEL_KEYS).agg(
        F.expr("max(rated_at) AS rated_at"),
        F.expr(
            "flatten(sort_array(collect_list(struct(rated_at, votes))).votes) AS votes"
        ),
        F.expr("flatten(collect_list(vote_ids)) AS vote_ids"),
    )
    rated = models.join(votes, list(MODEL_KEYS), "left").withColumn(
        "votes", F.coalesce("votes", F.array())
    )
    rating_cols = {
        "ratings": F.concat("ratings", "votes"),
        "new_votes": F.size("votes").cast("bigint"),
    }
    return with_rating_summary(rated.withColumns(rating_cols).drop("votes"))


def build_rated_metadata(rated_models: DataFrame) -> DataFrame:
    """Build metadata file records for models with new votes. All keys other than `ratings` keep their values."""
    other_entries_sql = "filter(map_entries(from_json(content, 'map<string, variant>')), entry -> entry.key != 'ratings')"
    member_sql = "to_json(CAST(entry.key AS variant)) || ':' || coalesce(to_json(entry.value), 'null')"
    members_sql = f"transform({other_entries_sql}, entry -> {member_sql})"
    document_sql = f"""'{{' || concat_ws(',', {members_sql}, '"ratings":' || to_json(ratings)) || '}}'"""
    return rated_models.filter("new_votes > 0").select(
        F.concat(model_folder(), F.lit(METADATA_FILE)).alias("path"),
        F.col("rated_at").alias("modified_at"),
        F.expr(document_sql).alias("content"),
        "vote_ids",
    )


def to_catalog_state(models: DataFrame) -> DataFrame:
    """Project the catalog to the state columns that `merge_actions` maintains."""
    return models.selectExpr(
        *MODEL_KEYS,
        "symbol",
        "bigint(NULL) AS published_by",
        "bigint(size(ratings)) AS votes",
        "aggregate(ratings, 0L, (total, rating) -> total + rating) AS rating_sum",
    )


def merge_actions(current_state: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply a log of publishes, votes and deletes to the catalog state, as if it were replayed in order.

    Actions before a model's last delete are ignored. After it, only the first complete publish and the votes
    that follow apply. All three are computed as aggregates, so no model's log is ever sorted or collected.
    """
    keys = list(MODEL_KEYS)
    actions = actions.withColumn("moment", F.expr(_ACTION_ORDER))
    deletes = (
        actions.filter("kind = 'delete'")
        .groupBy(*keys)
        .agg(F.max("moment").alias("deleted"))
    )
    retained_models = current_state.join(deletes, keys, "anti")
    submissions = actions.filter((F.col("kind") == "publish") & _is_complete()).select(
        *keys, "symbol", "moment"
    )
    submissions = lookup_join(submissions, deletes, keys, "left").filter(
        "deleted IS NULL OR moment > deleted"
    )
    published = materialize(
        filter_new_keys(
            first_row_per_key(submissions, keys, ["moment"]), retained_models, keys
        ),
        "published",
    )

    votes = lookup_join(
        actions.filter(_IS_VALID_VOTE),
        published.selectExpr(*keys, "moment AS since"),
        keys,
        "left",
    )
    votes_by_model = votes.filter("since IS NULL OR moment > since").groupBy(*keys)
    vote_totals = votes_by_model.agg(
        F.count("*").alias("new_votes"), F.sum("rating").alias("new_sum")
    )
    new_models = published.selectExpr(
        *keys,
        "symbol",
        "moment.action_id AS published_by",
        "0L AS votes",
        "0L AS rating_sum",
    )
    return (
        retained_models.unionByName(new_models)
        .join(vote_totals, keys, "left")
        .selectExpr(
            *keys,
            "symbol",
            "published_by",
            "votes + coalesce(new_votes, 0) AS votes",
            "rating_sum + coalesce(new_sum, 0) AS rating_sum",
        )
    )
