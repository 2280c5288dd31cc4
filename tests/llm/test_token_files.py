"""Test token files against full-text encoding with the Hugging Face tokenizers library."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from made_up import documents, prose, records, stored
from tokenizers import Tokenizer

from wickline.llm import plans, tokenizing, varbyte
from wickline.llm.texts import TextBatch
from wickline.llm.token_files import read_tokens, write_tokens
from wickline.llm.tokenizing import WordTokenizer

TOKENIZER_PATH = plans.tokenizer_file(plans.BYTE_TOKENIZER)
FRAGMENTS = [
    *" \n\t\r.,'!aZ7é語\u00a0\u2003\x1c\x85",
    "  ",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
    "word",
]
FRAGMENTS += [*"#-_<|\\×²ßΩж٣\x0b\u0301", "\r\n", "\n\n", "42"]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(Path(TOKENIZER_PATH).read_text())


def matches_reference_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(TextBatch(texts))
    expected_ids = [
        tokenizer.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    return [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == expected_ids


def expected(rows):
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    start = 0
    for doc_id, text in rows:
        ids = [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        yield {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": checksum,
            "ids": ids,
        }
        start += len(ids)


def test_varbyte_layout():
    control, data = varbyte.pack(np.array([1, 256, 65536, 2**32 - 1, 5], np.uint32))
    assert control == bytes([0b11100100, 0]) and data == bytes(
        [1, 0, 1, 0, 0, 1, 255, 255, 255, 255, 5, 0, 0, 0]
    )
    with pytest.raises(ValueError, match="do not fit"):
        varbyte.unpack(control, data[:-1], 5)


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(values):
    assert (
        varbyte.unpack(*varbyte.pack(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["\n\n", "."])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.by_words and matches_reference_encoding(tokenizer, texts)


def test_pretokenization_matches_reference_for_low_code_points(tokenizer):
    assert matches_reference_encoding(
        tokenizer,
        [f"a{c}e {c}{c}1{c}!{c}  {c}\n\n{c} '{c}s" for c in map(chr, range(0x900))],
    )


@pytest.mark.parametrize(
    "added, by_words",
    [("<pad>", True), ("end_here", False), ("<x1>", False), ("<a b>", False)],
)
def test_falls_back_to_full_text_encoding_when_added_token_could_be_split(
    added, by_words
):
    hf_tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    hf_tokenizer.add_tokens([added])
    tokenizer = WordTokenizer(hf_tokenizer.to_str())
    assert tokenizer.by_words == by_words and matches_reference_encoding(
        tokenizer, [f"one\n\n{added}two {added}.{added}  3"]
    )


def test_encoding_with_full_cache_and_fallback_tokenizer(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 100)
    fallback_tokenizer = WordTokenizer(
        Path(plans.tokenizer_file("word_bpe_49k.json")).read_text()
    )
    assert not fallback_tokenizer.by_words
    assert all(
        matches_reference_encoding(encoder, [prose(n), "", "A b."])
        for encoder in (tokenizer, fallback_tokenizer)
        for n in range(3)
    )


def test_edge_case_rows_round_trip_with_and_without_spark(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "!"),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (4, prose(4, 120_000)),
    ]
    rows += [(doc_id, prose(doc_id)) for doc_id in range(5, 60)]
    write_tokens(
        documents(spark, rows[::-1]).repartition(3), str(tmp_path), TOKENIZER_PATH
    )
    expected_rows = list(expected(rows))
    assert records(read_tokens(spark, str(tmp_path)).orderBy("start")) == expected_rows

    token_stream = [token for row in expected_rows for token in row["ids"]]
    ranking = pq.read_table(tmp_path / "ranking")["token_id"].to_numpy()
    counts = Counter(token_stream)
    assert ranking.tolist() == sorted(counts, key=lambda token: (-counts[token], token))
    part_files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    blocks = [block for path in part_files for block in pq.read_table(path).to_pylist()]
    decoded = [
        varbyte.decode(block["control"], block["data"], sum(block["lengths"]), ranking)
        for block in blocks
    ]
    assert np.concatenate(decoded).tolist() == token_stream
    assert sum(len(block["control"] + block["data"]) for block in blocks) < 1.6 * len(
        token_stream
    )


def test_empty_incomplete_and_existing_output_directories(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(documents(spark, []), str(tmp_path), TOKENIZER_PATH)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), TOKENIZER_PATH)


def test_plan_round_trips_every_document(spark, tables):
    expected_rows = list(
        expected(sorted(stored(tables, "documents", "doc_id", "text").items()))
    )
    result = records(plans.token_file_index(spark, tables).orderBy("doc_id"))
    assert [
        row | {"ids": expected_row["ids"]}
        for row, expected_row in zip(result, expected_rows, strict=True)
    ] == expected_rows
