"""Test the model catalog and its jobs. Users, models and malformed documents are synthetic."""

import json
import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from support import bar_time, collect_column, silver_bar, table, collect_tuples

from wickline.jobs import evaluation, marketplace
from wickline.jobs.model_strategies import price_model_strategy
from wickline.models.linear import fit_linear
from wickline.operators import catalog
from wickline.schemas import (
    MODEL_KEYS,
    MODEL_ACTIONS,
    MODEL_FILES,
    MODEL_SIGNALS,
    SILVER,
)
from wickline.sources import exports
from wickline.sources.model_store import ModelStore

SUBMISSION_FORM = {
    "description": " ",
    "model_type": "SCRIPTING",
    "symbol": "A",
    "base_currency": "USD",
    "frequency": "15min",
    "script_file": "run.py",
}


def model(folder, *filenames, **metadata):
    return {f"{folder}/metadata.json": json.dumps(metadata)} | {
        f"{folder}/{filename}": None for filename in filenames or ["run.py"]
    }


def make_files_df(spark, contents):
    return table(
        spark,
        MODEL_FILES,
        [
            (f"models/{path}", bar_time(0), content)
            for path, content in contents.items()
        ],
    )


def make_actions_df(spark, *actions):
    records = (
        {
            "action_id": action_id,
            "acted_at": bar_time(action_id),
            "kind": kind,
            **dict(zip(MODEL_KEYS, folder.split("/"))),
            **fields,
        }
        for action_id, (kind, folder, fields) in enumerate(actions)
    )
    return table(spark, MODEL_ACTIONS, records)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def test_model_requires_valid_metadata_and_script_in_same_directory(spark):
    contents = model(
        "u/ok/1", "a.py", "b.ipynb", ratings=[5, "4", None, 2.5, 2]
    ) | model("u/bare/1")
    contents |= (
        model("u/nested/1", "old/run.py")
        | model("u/text/1", "run.py.txt")
        | {"stray.py": ""}
    )
    for name, document in {
        "cut": '{"ratings": [1, 2], "a": {}',
        "list": "[{}]",
        "null": None,
        "empty": "",
    }.items():
        contents |= model(f"u/{name}/1") | {f"u/{name}/1/metadata.json": document}
    models_df = catalog.published_models(make_files_df(spark, contents))
    assert collect_tuples(
        models_df, "model_name", "ratings", "mean_rating", "stars"
    ) == [
        ("bare", [], None, None),
        ("ok", [5, 2], 3.5, 3),
    ]


def test_search_rounds_ratings_half_to_even(spark):
    contents = (
        model("Ana/TREND a/1", ratings=[2, 3])
        | model("ana/Trend b/1", ratings=[3, 4])
        | model("ana/dip/1")
    )
    models_df = catalog.published_models(make_files_df(spark, contents))
    assert collect_tuples(catalog.search(models_df, min_rating=3), "model_name") == [
        ("Trend b",)
    ]
    assert [
        catalog.search(models_df, **query).count()
        for query in ({}, {"name": "tRend", "user": "AN"}, {"owner": "Ana"})
    ] == [3, 2, 1]


def test_registration_never_overwrites(spark, store):
    store.files.append(make_files_df(spark, {"u/m/1/old/notes.txt": "keep"}))
    actions_df = make_actions_df(
        spark,
        ("publish", "u/m/1", SUBMISSION_FORM),
        ("publish", "u/m/1.1", SUBMISSION_FORM | {"model_type": "ML"}),
        ("publish", "u/m/1.1", SUBMISSION_FORM | {"requirements": "lakesdk==2, numpy"}),
        ("publish", "u/m/1.1", SUBMISSION_FORM),
        ("publish", "u/m/", SUBMISSION_FORM),
    )
    results = collect_tuples(
        marketplace.register_submissions(store, actions_df),
        "action_id",
        "status",
        "job_name",
        "packages",
    )
    assert [result[1] for result in results] == [
        "exists",
        "incomplete",
        "accepted",
        "exists",
        "incomplete",
    ]
    assert results[2][2:] == ("u_m_1.1_job", "numpy")
    assert (
        marketplace.register_submissions(store, actions_df)
        .filter("status = 'accepted'")
        .isEmpty()
    )
    assert store.files.read().count() == 3
    assert collect_tuples(
        catalog.published_models(store.files.read()),
        "model_version",
        "frequency",
        "ratings",
    ) == [("1.1", "15min", [])]


def test_removal_preserves_similar_names_and_unrelated_files(spark, store):
    store.files.append(
        make_files_df(
            spark, model("u/m/1", "deep/run.py") | model("u/m/10") | {"notes.txt": None}
        )
    )
    store.signals.append(
        table(
            spark,
            MODEL_SIGNALS,
            [dict(zip(MODEL_KEYS, (user, "m", "1"))) for user in "uUU"],
        )
    )
    for _ in range(2):
        marketplace.remove(
            store,
            make_actions_df(
                spark,
                ("delete", "u/m/1", {}),
                ("delete", "u/m/1", {}),
                ("rate", "u/m/10", {}),
            ),
        )
        assert collect_tuples(
            catalog.count_stored_by_version(store.files.read(), store.signals.read())
        ) == [
            ("U", "m", "1", 0, 2),
            ("u", "m", "10", 2, 0),
        ]
    assert store.files.read().count() == 3


def test_votes_update_only_the_ratings_field(spark, store):
    metadata = {
        "description": 'say "ñ"\n',
        'odd "key"': {"nested": [1, None, True]},
        "nothing": None,
    }
    store.files.append(
        make_files_df(spark, model("u/m/1", ratings=[1], **metadata) | model("u/m/2"))
    )
    votes = [
        {"rating": 5, "acted_at": bar_time(99)},
        {"rating": 3},
        {"rating": 6},
        {"rating": None},
        {"rating": 2},
    ]
    rated_df = marketplace.rate(
        store,
        make_actions_df(
            spark,
            *(("rate", "u/m/1", vote) for vote in votes),
            ("rate", "u/m/9", {"rating": 1}),
        ),
    )
    assert collect_tuples(rated_df, "model_version", "new_votes", "mean_rating") == [
        ("1", 3, 2.75),
        ("2", 0, None),
    ]
    contents = dict(collect_tuples(store.files.read(), "path", "content"))
    assert len(contents) == 4 and json.loads(
        contents["models/u/m/1/metadata.json"]
    ) == metadata | {"ratings": [1, 3, 2, 5]}


def test_votes_are_counted_once_on_retry(spark, store, monkeypatch):
    @contextmanager
    def fail_before_commit(_, parent_dir):
        yield f"{parent_dir}/attempt"
        raise ConnectionError

    store.files.append(make_files_df(spark, model("u/m/1", ratings=[1])))
    votes_df = make_actions_df(spark, ("rate", "u/m/1", {"rating": 5}))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("wickline.files.staging_folder", fail_before_commit)
        marketplace.rate(store, votes_df)
    marketplace.rate(store, votes_df)
    assert collect_tuples(catalog.published_models(store.files.read()), "ratings") == [
        ([1, 5],)
    ]


def test_votes_and_deletes_rewrite_only_affected_partitions_and_apply_once(
    spark, store
):
    def count_replaced_files(job):
        files_before = set(Path(store.root).glob("*/shelf=*/*.parquet"))
        job(store, actions_df)
        return len(files_before - set(Path(store.root).glob("*/shelf=*/*.parquet")))

    store.files.append(
        make_files_df(
            spark,
            {path: text for n in range(6) for path, text in model(f"u/m/{n}").items()},
        )
    )
    store.signals.append(
        table(
            spark,
            MODEL_SIGNALS,
            [dict(zip(MODEL_KEYS, ("u", "m", str(n)))) for n in range(6)],
        )
    )
    actions_df = make_actions_df(
        spark, ("rate", "u/m/1", {"rating": 5}), ("delete", "u/m/2", {})
    )
    assert [
        count_replaced_files(job)
        for job in (marketplace.rate, marketplace.rate, marketplace.remove)
    ] == [1, 0, 2]
    ratings = collect_tuples(
        catalog.published_models(store.files.read()), "model_version", "ratings"
    )
    assert (
        ratings == [("0", []), ("1", [5]), ("3", []), ("4", []), ("5", [])]
        and store.signals.read().count() == 5
    )


def test_weekly_run_recovers_from_failure_and_clears_stale_state_on_publish(
    spark, store, tmp_path, monkeypatch
):
    def make_signal(version):
        return dict(
            zip(MODEL_KEYS, ("u", "m", version)),
            datetime=bar_time(0),
            close=1.0,
            signal=1,
        )

    def run_weekly():
        report_df = marketplace.run_weekly_evaluation(
            store, actions_df, bars_df, str(tmp_path / "weekly")
        )
        return collect_tuples(
            report_df, "model_version", "published_by", "votes", "evaluated", "bars"
        )

    store.files.append(
        make_files_df(
            spark,
            model("u/m/1", "rsi_trend.py", ratings=[1])
            | model("u/m/2")
            | model("u/m/3"),
        )
    )
    store.signals.append(table(spark, MODEL_SIGNALS, map(make_signal, "1234")))
    bars_df = table(
        spark, SILVER, [silver_bar("A", bar_time(index)) for index in range(3)]
    )
    action_log = [("delete", "u/m/1", {}), ("publish", "u/m/1", SUBMISSION_FORM)]
    action_log += [("rate", "u/m/1", {"rating": 4}), ("delete", "u/m/2", {})]
    actions_df = make_actions_df(
        spark,
        *action_log,
        ("publish", "u/m/4", SUBMISSION_FORM | {"script_file": "rsi_trend.py"}),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marketplace, "conform", lambda *_: 1 / 0)
        run_weekly()
    assert run_weekly() == [
        ("1", 1, 1, False, 0),
        ("3", None, 0, False, 1),
        ("4", 4, 0, True, 3),
    ]
    stored_counts = collect_tuples(
        catalog.count_stored_by_version(store.files.read(), store.signals.read()),
        "model_version",
        "files",
        "signal_rows",
    )
    assert stored_counts == [("1", 2, 0), ("3", 2, 1), ("4", 2, 0)]
    store.signals.append(table(spark, MODEL_SIGNALS, [make_signal("1")]))
    assert run_weekly() == [
        ("1", 1, 1, False, 1),
        ("3", None, 0, False, 1),
        ("4", 4, 0, True, 3),
    ]


def test_incremental_merge_is_idempotent_and_matches_full_replay(spark, tmp_path):
    rng = random.Random(5)
    kinds = ["publish", "rate", "rate", "rate", "delete"]
    action_log = [
        (
            rng.choice(kinds),
            f"u/m/{rng.randrange(12)}",
            SUBMISSION_FORM | {"rating": rng.randrange(7)},
        )
        for _ in range(150)
    ]
    expected = {str(version): (None, [4]) for version in range(0, 14, 2)}
    files_df = make_files_df(
        spark,
        {
            path: text
            for version in expected
            for path, text in model(f"u/m/{version}", ratings=[4]).items()
        },
    )
    for action_id, (kind, folder, fields) in enumerate(action_log):
        version = folder.rpartition("/")[2]
        if kind == "publish":
            expected.setdefault(version, (action_id, []))
        elif kind == "delete":
            expected.pop(version, None)
        elif version in expected and 1 <= fields["rating"] <= 5:
            expected[version][1].append(fields["rating"])

    actions_df = make_actions_df(spark, *action_log)
    for batch_df in (actions_df.filter("action_id < 120"), actions_df, actions_df):
        merged_df = marketplace.merge_action_log(str(tmp_path), files_df, batch_df)
    assert collect_tuples(
        merged_df, "model_version", "published_by", "votes", "mean_rating"
    ) == [
        (version, published_by, len(votes), sum(votes) / len(votes) if votes else None)
        for version, (published_by, votes) in sorted(expected.items())
    ]


def test_evaluation_shares_signals_across_versions_and_reports_skipped_models(
    spark, tmp_path
):
    def threshold_strategy(market, threshold):
        return market.closes().withColumn(
            "signal", (F.col("close") > threshold).cast("int")
        )

    metadata = {"symbol": "A", "base_currency": "USD", "frecuency": "15min"}
    contents = model("u/other/1", **metadata) | model(
        "u/unlisted/1", "above.py", **metadata | {"symbol": "a"}
    )
    for version in "123":
        contents |= model(f"u/m/{version}", "above.py", **metadata)
    bars_df = table(
        spark,
        SILVER,
        [
            silver_bar("A", bar_time(1000 * index), close)
            for index, close in enumerate([1.0, 3.0])
        ],
    )
    for threshold in (0, 2):
        evaluation.evaluate_models(
            make_files_df(spark, contents),
            bars_df,
            str(tmp_path),
            known={"above.py": threshold_strategy},
            fitted={"above.py": threshold},
        )
    exported_df = exports.read_csv(spark, f"{tmp_path}/signals", MODEL_SIGNALS)
    assert collect_tuples(exported_df, "model_version", "signal") == [
        (version, signal) for version in "123" for signal in (0, 1)
    ]
    skipped_df = spark.read.csv(f"{tmp_path}/reports/not_evaluated", header=True)
    assert collect_tuples(skipped_df, "model_name", "reason") == [
        ("other", "no known strategy"),
        ("unlisted", "no bars in the period"),
    ]
    reduced_files_df = make_files_df(
        spark, model("u/m/1", "above.py", **metadata) | model("u/m/2", "above.py")
    )
    evaluation.evaluate_models(
        reduced_files_df,
        bars_df,
        str(tmp_path),
        known={"above.py": threshold_strategy},
        fitted={"above.py": 0},
    )
    assert (
        collect_tuples(
            exports.read_csv(spark, f"{tmp_path}/signals", MODEL_SIGNALS),
            "model_version",
        )
        == [("1",)] * 2
    )


def test_evaluation_generates_signals_from_fitted_price_model(spark, tmp_path):
    prices = [100.0, 101.0, 111.0, 112.0, 113.0, 100.0, 99.0]
    index_df, crypto_df = (
        table(
            spark,
            SILVER,
            [
                silver_bar(symbol, bar_time(step), price)
                for step, price in enumerate(prices)
            ],
        )
        for symbol in ("Oak", "A")
    )
    train_df = table(
        spark,
        "symbol string, oak_close double, label double",
        [("A", x, 2 * x) for x in prices],
    )
    signals_df = evaluation.evaluate_models(
        make_files_df(
            spark,
            model(
                "u/m/1", "line.py", symbol="A", base_currency="USD", frecuency="15min"
            ),
        ),
        crypto_df,
        str(tmp_path),
        known={"line.py": price_model_strategy(index_df, ["Oak"])},
        fitted={"line.py": fit_linear(train_df, ["symbol"], ["oak_close"])},
    )
    assert collect_column(signals_df, "signal") == [0, 1, 1, 0, 1, 1, 0]
