import inspect

import pytest
from support import bar_time, silver_bar, table, collect_tuples

from wickline import cli
from wickline.schemas import SDK_CALLS, SILVER
from wickline.sources.bar_files import SAMPLE_CLASSES


def run(spark, command_line):
    cli.execute(spark, cli.build_parser().parse_args(command_line.split()))


def test_load_promote_and_read_end_to_end(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "Oak_15_2023.csv").write_text(
        "1703980800,1,2,1,2,5\n1704067200,2,3,2,3,5\n"
    )
    lake_arg = f"--lake {tmp_path}/lake"
    run(
        spark,
        f"load-files {lake_arg} --source {tmp_path}/files --asset-type indices --run-date 2024-01-02",
    )
    run(spark, f"promote-latest {lake_arg} --asset-types indices --run-date 2024-01-02")
    run(spark, f"rebuild-gold {lake_arg}")
    run(
        spark,
        f"read {lake_arg} --table silver_t_indices --symbol Oak --from-year 2024 --output {tmp_path}/out",
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "symbol", "year", "close"
    ) == [("Oak", 2024, 3)]


def test_import_evaluate_and_report_models_end_to_end(spark, lake, tmp_path):
    model_dir = tmp_path / "models" / "ana" / "dip" / "1"
    model_dir.mkdir(parents=True)
    (model_dir / "rsi_trend.py").write_text("# made up for the test")
    (model_dir / "metadata.json").write_text(
        '{"symbol": "A", "base_currency": "USD", "frecuency": "15min"}'
    )
    lake.append_silver(
        table(
            spark, SILVER, [silver_bar("A", bar_time(index)) for index in range(-2, 3)]
        )
    )
    store_arg = f"--store {tmp_path}/store"
    target_arg = f"--target {tmp_path}/evaluation"
    run(spark, f"import-models {store_arg} --source {tmp_path}")
    run(spark, f"evaluate-models {store_arg} --lake {lake.root} {target_arg}")
    run(spark, f"report-models {store_arg} {target_arg} --output {tmp_path}/out")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "model_name", "bars", "final_balance"
    ) == [("dip", 3, 10000)]


def test_train_classifier_and_score_requests_end_to_end(spark, tmp_path):
    (tmp_path / "samples").mkdir()
    csv_lines = [
        f"{10 * label + n / 20},0,0,0,{class_name}"
        for class_name, label in SAMPLE_CLASSES.items()
        for n in range(20)
    ]
    (tmp_path / "samples" / "a.csv").write_text(
        "\n".join(["x1,x2,x3,x4,class", *csv_lines])
    )
    sdk_call = {
        "call_id": 1,
        "endpoint": "predict",
        "body": '{"inputs": [[21, 0, 0, 0], [0, 0, 0, 0]]}',
    }
    table(spark, SDK_CALLS, [sdk_call]).write.parquet(f"{tmp_path}/calls")
    run(spark, f"train-classifier --source {tmp_path}/samples --model {tmp_path}/model")
    run(
        spark,
        f"score-requests --calls {tmp_path}/calls --model {tmp_path}/model --output {tmp_path}/out",
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "row_no", "prediction"
    ) == [(1, 2), (2, 0)]


def test_options_match_command_parameters():
    param_names = {
        name
        for job in cli.COMMANDS.values()
        for name in inspect.signature(job).parameters
    }
    assert param_names - {"spark"} == set(cli.OPTIONS)


def test_rejects_missing_required_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["daily-rates", "--lake", "somewhere"])
