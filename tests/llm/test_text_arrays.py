"""Test vectorized text operations against pure-Python reference implementations."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wickline.llm import ragged
from wickline.llm.hashing import KeyIndex, hash_ranges, mix64
from wickline.llm.texts import TextBatch, WordBatch

TEXTS = st.lists(st.none() | st.text("aAbÉé語 \n\t\x00.“", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_spans_match_regex_reference(texts):
    words = WordBatch.between_spaces(TextBatch(texts))
    word_indices = np.arange(len(words.hashes))
    actual = list(
        zip(
            ragged.parent_indices(words.offsets),
            *words.span(
                ragged.parent_indices(words.offsets), word_indices, word_indices
            )
        )
    )
    regex_matches = (re.finditer(r"[^ \t-\r]+", text or "") for text in texts)
    assert actual == [
        (row_index, *match.span())
        for row_index, matches in enumerate(regex_matches)
        for match in matches
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    hashes, offsets = WordBatch.without_punctuation(TextBatch(texts)).shingles(size)
    word_lists = [re.findall(r"\w+", (text or "").lower()) for text in texts]
    expected = [
        [tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1 if w else 0))]
        for w in word_lists
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(hashes.tolist(), all_shingles)))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


def test_hash_depends_on_every_byte_and_byte_order():
    inputs = [
        b"",
        b"\0",
        b"\0" * 8,
        b"\0" * 9,
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
    ]
    inputs += [b"x" * pos + b"y" + b"x" * (40 - pos) for pos in range(41)]
    offsets = ragged.counts_to_offsets([len(data) for data in inputs * 2])
    hashes = hash_ranges(
        np.frombuffer(b"".join(inputs * 2), np.uint8), offsets[:-1], offsets[1:]
    ).reshape(2, -1)
    assert len(set(hashes[0])) == len(inputs) and (hashes[0] == hashes[1]).all()


def test_key_index_returns_all_values_for_key():
    keys = mix64(np.array([1, 2, 1, 3], np.uint64))
    query_indices, values = KeyIndex(keys[:3], np.array([10, 20, 30])).lookup(
        keys[::-1]
    )
    assert list(zip(query_indices, values)) == [
        (1, 10),
        (1, 30),
        (2, 20),
        (3, 10),
        (3, 30),
    ]


def test_batch_slices_does_not_split_oversized_element():
    batches = ragged.batch_slices(np.array([2, 3, 50, 1, 4, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
