"""Readers for CSV files of historical bars and labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.functions.numbers import parse_double, parse_int
from wickline.functions.text import lookup, trim_to_null
from wickline.functions.times import parse_epoch
from wickline.schemas import OHLCV_COLUMNS, MEASURE_COLUMNS, to_ddl

BAR_FIELDS = dict.fromkeys(("timestamp", *MEASURE_COLUMNS), "string")

SAMPLE_FEATURES = ("x1", "x2", "x3", "x4")
SAMPLE_CLASSES = {"Calm": 0, "Choppy": 1, "Wild": 2}
SAMPLE_FIELDS = dict.fromkeys((*SAMPLE_FEATURES, "class", "_corrupt_record"), "string")

# Quoting is disabled, so every comma is a delimiter. A carriage return is whitespace, not a line separator.
UNQUOTED_CSV_OPTIONS = {"quote": "", "lineSep": "\n", "mode": "PERMISSIVE"}


def write_lines_as_files(lines_df: DataFrame, path: str) -> None:
    """Write (file_name, line) rows as text. Each file, whatever its size, becomes a partition directory of part files."""
    lines_df.select("file_name", "line").hint(
        "rebalance", "file_name"
    ).write.partitionBy("file_name").text(path)


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of headerless bar files, or the output of `write_lines_as_files`, in a single scan.

    Returns one row per non-blank line, with its `file_name`. Fields are read as strings and parsed
    individually, so a malformed field becomes null without affecting the rest of the row.
    """
    reader = spark.read.options(**UNQUOTED_CSV_OPTIONS)
    if files.glob_exists(spark, f"{path}/file_name=*"):
        raw_df = reader.schema(to_ddl({**BAR_FIELDS, "file_name": "string"})).csv(path)
    else:
        file_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        raw_df = (
            reader.schema(to_ddl(BAR_FIELDS))
            .csv(path)
            .withColumn("file_name", file_name)
        )
    return raw_df.withColumns({name: trim_to_null(name) for name in BAR_FIELDS}).select(
        "file_name",
        "timestamp",
        parse_epoch("timestamp").alias("datetime"),
        *(parse_double(name).alias(name) for name in OHLCV_COLUMNS),
        parse_int("trades").alias("trades"),
    )


def _parse_valid_samples(raw_df: DataFrame) -> DataFrame:
    parsed_cols = {name: parse_double(trim_to_null(name)) for name in SAMPLE_FEATURES}
    parsed_cols["label"] = F.when(
        F.isnull("_corrupt_record"), lookup(trim_to_null("class"), SAMPLE_CLASSES)
    )
    return (
        raw_df.withColumns(parsed_cols)
        .drop("class", "_corrupt_record")
        .dropna(subset=list(parsed_cols))
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers, keeping rows with exactly four finite numbers and a known class, encoded as `label`."""
    return _parse_valid_samples(
        spark.read.options(**UNQUOTED_CSV_OPTIONS, header=True)
        .schema(to_ddl(SAMPLE_FIELDS))
        .csv(path)
    )


def decode_samples(lines_df: DataFrame) -> DataFrame:
    """Parse a DataFrame of raw CSV lines as `read_samples` does, keeping each sample's file_name and line_no."""
    fields = F.inline(
        F.array(F.from_csv("line", to_ddl(SAMPLE_FIELDS), UNQUOTED_CSV_OPTIONS))
    )
    return _parse_valid_samples(lines_df.select("file_name", "line_no", fields))
