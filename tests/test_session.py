import threading

import pytest

from wickline import files
from wickline.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_path,
    scratch_scope,
    get_shared_dir,
)
from wickline.session import run_concurrently, configure_session, setting


def test_scratch_path_is_under_shared_dir(spark):
    assert scratch_path(spark, "probe").startswith(get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(spark)


def test_scratch_scope_deletes_only_data_materialized_in_scope(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside").inputFiles()[0]
        )
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file) and unscoped_df.count() == 3


def test_run_concurrently_waits_for_other_tasks_before_raising(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise LookupError

    with pytest.raises(LookupError):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failed.wait(10) and spark.range(2).count()),
        )
    assert results == [2]


def test_configure_session_preserves_existing_config_except_time_zone(spark):
    timestamp_type_key = "spark.sql.parquet.outputTimestampType"
    time_zone_key = "spark.sql.session.timeZone"
    with setting(spark, timestamp_type_key, "INT96"), setting(
        spark, time_zone_key, "Asia/Tokyo"
    ):
        configure_session(spark)
        assert (spark.conf.get(timestamp_type_key), spark.conf.get(time_zone_key)) == (
            "INT96",
            "UTC",
        )
