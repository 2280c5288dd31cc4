"""Write a corpus as compactly encoded token ids, and read them back.

Ids are replaced by their corpus-wide frequency rank, so common tokens take one byte in the `varbyte` encoding. The
bytes are stored uncompressed in Parquet files, which Spark commits safely on any file system and which a training
job can read without Spark:

    <path>/ranking                 rank, token_id, count
    <path>/blocks/segment=<n>      start, doc_ids, lengths, control, data

Each block contains whole documents sorted by `doc_id`, and blocks and segments follow the same order. `start` is the
number of tokens preceding the block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wickline import files
from wickline.llm import ragged, varbyte
from wickline.llm.batches import (
    BATCH_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    slice_texts_by_bytes,
)
from wickline.llm.texts import TextBatch
from wickline.llm.tokenizing import WordTokenizer
from wickline.scratch import scratch_path, scratch_scope
from wickline.session import shuffle_cleanup

RANKING_SCHEMA = "rank long, token_id long, count long"
BLOCK_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>, control binary, data binary"
)
TOKENS_PER_BLOCK = 2**17

# Until global token counts are known, each block is encoded with its own ranking and `start` is segment-relative.
_STAGING_SCHEMA = f"segment int, {BLOCK_SCHEMA}, ranking array<int>, counts array<long>"
# Rows are large, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(2**24),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _block_writer(blocks_df: DataFrame) -> DataFrameWriter:
    return blocks_df.write.options(**_PARQUET_OPTIONS)


def _blocks(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict of Arrow scalars keyed by column name."""
    for batch in batches:
        yield from (
            dict(zip(batch.column_names, values)) for values in zip(*batch.columns)
        )


def _decode_block(block: dict, ranking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = ragged.counts_to_offsets(block["lengths"].values.to_numpy())
    return (
        varbyte.decode(
            block["control"].as_py(), block["data"].as_py(), offsets[-1], ranking
        ),
        offsets,
    )


def _stage_tokens(
    texts_df: DataFrame, tokenizer_json: str, end_id: int, docs_per_segment: int
) -> DataFrame:
    """Sort and tokenize the texts, staging the result in scratch storage so shuffle files can be deleted right away."""
    spark = texts_df.sparkSession

    def tokenize(batches: Batches) -> Iterator[list]:
        tokenizer, start = None, 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(batch["text"], 8 * BATCH_BYTES)
        ):
            tokenizer = tokenizer or WordTokenizer(tokenizer_json)
            ids, offsets = ragged.pad_lists(
                *tokenizer.encode(TextBatch(rows["text"])), 1, end_id
            )
            for doc_slice in ragged.batch_slices(
                lengths := np.diff(offsets), TOKENS_PER_BLOCK
            ):
                block = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
                ranking = varbyte.rank_by_frequency(counts := np.bincount(block))
                metadata = (
                    rows["segment"][0].as_py(),
                    start,
                    rows["doc_id"][doc_slice].to_pylist(),
                    lengths[doc_slice],
                )
                payload = (
                    *varbyte.encode(block, ranking),
                    ranking.astype(np.int32),
                    counts[ranking],
                )
                yield [[value] for value in metadata + payload]
                start += len(block)

    num_segments = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(texts_df.count() / docs_per_segment),
    )
    sorted_df = texts_df.repartitionByRange(
        num_segments, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    path = scratch_path(spark, "tokens")
    with shuffle_cleanup(spark):
        _block_writer(
            map_batches(
                sorted_df.withColumn("segment", F.spark_partition_id()),
                tokenize,
                _STAGING_SCHEMA,
            )
        ).parquet(path)
    return spark.read.schema(_STAGING_SCHEMA).parquet(path)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    docs_per_segment: int = 50_000,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new directory.

    The texts are shuffled once and tokenized once. Only per-token and per-segment counts are collected to the driver.
    A null or empty text is written as just `end_id`. Null ids sort first, rows with the same id are ordered by text,
    and duplicate rows are preserved. Other columns are ignored, and empty input produces a readable, empty dataset.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        staged_df = _stage_tokens(
            select_id_and_text(docs),
            Path(tokenizer_file).read_text(encoding="utf-8"),
            end_id,
            docs_per_segment,
        )
        counts_df = (
            staged_df.select(F.inline(F.arrays_zip("ranking", "counts")))
            .groupBy("ranking")
            .agg(F.sum("counts"))
        )
        # This unpartitioned window is safe because it has only one row per vocabulary token.
        ranking_df = counts_df.toDF("token_id", "count").selectExpr(
            "row_number() OVER (ORDER BY count DESC, token_id) - 1L AS rank",
            "bigint(token_id) AS token_id",
            "count",
        )
        ranking_df.write.parquet(f"{path}/ranking")
        ranking = _read_ranking(spark, path)
        segment_sizes = dict(
            sorted(
                staged_df.select("segment", F.explode("lengths"))
                .groupBy("segment")
                .sum("col")
                .collect()
            )
        )
        segment_offsets = dict(
            zip(segment_sizes, accumulate(segment_sizes.values(), initial=0))
        )

        def reencode(batches: Batches) -> Iterator[list]:
            for block in _blocks(batches):
                segment, (ids, _) = block["segment"].as_py(), _decode_block(
                    block, block["ranking"].values.to_numpy()
                )
                metadata = (
                    f"{segment:07d}",
                    segment_offsets[segment] + block["start"].as_py(),
                    block["doc_ids"],
                    block["lengths"],
                )
                yield [[value] for value in metadata + varbyte.encode(ids, ranking)]

        blocks_df = map_batches(
            staged_df.drop("counts"), reencode, f"segment string, {BLOCK_SCHEMA}"
        )
        _block_writer(blocks_df.sortWithinPartitions("segment", "start")).partitionBy(
            "segment"
        ).parquet(f"{path}/blocks")
    files.mark_complete(spark, path)


def _read_ranking(spark: SparkSession, path: str) -> np.ndarray:
    ranking_table = (
        spark.read.schema(RANKING_SCHEMA)
        .parquet(f"{path}/ranking")
        .toArrow()
        .sort_by("rank")
    )
    return ranking_table["token_id"].to_numpy().astype("<u4")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored document, with `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids`.

    Offsets, counts, checksums and ids all include the end id. The checksum is computed over the ids as little-endian
    unsigned 32-bit integers. Raises `FileNotFoundError` if the write to `path` did not complete.
    """
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete token files")
    ranking = _read_ranking(spark, path)

    def decode(batches: Batches) -> Iterator[list]:
        for block in _blocks(batches):
            ids, offsets = _decode_block(block, ranking)
            checksums = [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ]
            id_lists = ragged.to_list_array(ids.view("<i4"), offsets)
            yield [
                block["doc_ids"].values,
                block["start"].as_py() + offsets[:-1],
                np.diff(offsets),
                checksums,
                id_lists,
            ]

    blocks_df = (
        spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").drop("segment")
    )
    return map_batches(
        blocks_df,
        decode,
        "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>",
    )
