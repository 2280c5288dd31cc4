"""Test sampled segmentations against exhaustive enumeration and check round trips through SentencePiece."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import documents, prose, records, stored
from sentencepiece import SentencePieceProcessor
from support import table, collect_tuples

from wickline.llm import plans
from wickline.llm.pieces import read_vocabulary
from wickline.llm.segmentation import (
    SegmentationSampler,
    decode_pieces,
    sample_segmentations,
)
from wickline.llm.texts import TextBatch

MODEL_PATH = plans.tokenizer_file(plans.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(MODEL_PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def draw_segmentations(vocabulary, texts, num_samples, alpha=0.5):
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts)), pa.int64())})
    columns = SegmentationSampler(vocabulary, num_samples, alpha, 0).segment(
        batch, TextBatch(texts)
    )
    return list(zip(*(pa.array(column).to_pylist() for column in columns)))


def segmentation_probabilities(processor, vocabulary, text, alpha):
    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := processor.piece_to_id(suffix[:length])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *tail_ids)
                    for tail_ids in enumerate_segmentations(suffix[length:])
                )

    segmentations = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(alpha * vocabulary.scores[list(ids)].sum())
        for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_size_returns_each_segmentation_once(library, vocabulary):
    exact_probs = segmentation_probabilities(library, vocabulary, "at  rest.", 0.5)
    result = draw_segmentations(vocabulary, ["at  rest."], 500)
    assert 20 < len(result) == len(exact_probs) < 500 and {
        row[4] for row in result
    } == {0}
    assert {tuple(row[2]): math.exp(row[3]) for row in result} == pytest.approx(
        exact_probs
    )


def test_sample_frequencies_match_sampling_without_replacement(library, vocabulary):
    num_trials = 12_000
    exact_probs = segmentation_probabilities(library, vocabulary, "to an", 0.15)
    frequencies = [Counter(), Counter()]
    estimated_probs = Counter()
    for _, sample_index, ids, log_prob, log_inclusion, _ in draw_segmentations(
        vocabulary, ["to an"] * num_trials, 2, 0.15
    ):
        frequencies[sample_index][tuple(ids)] += 1 / num_trials
        estimated_probs[tuple(ids)] += math.exp(log_prob - log_inclusion) / num_trials
    for ids, prob in exact_probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in exact_probs.items()
            if first_ids != ids
        )
        assert [
            frequencies[0][ids],
            frequencies[1][ids],
            estimated_probs[ids],
        ] == pytest.approx([prob, second_draw_prob, prob], abs=0.015)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text() | st.text(" \n▁ab<s>🙂語", max_size=200), min_size=1, max_size=4)
)
def test_arbitrary_text_round_trips_through_sentencepiece(library, vocabulary, texts):
    for row_index, _, ids, _, _, round_trip in draw_segmentations(vocabulary, texts, 3):
        assert round_trip and library.decode(ids) == texts[row_index]


def test_sample_segmentations_edge_cases(spark, library):
    texts = {1: None, 2: "", 3: "7", 4: prose(4, 150_000), 5: "a" * 300_000 + "я" * 999}
    texts |= {6: prose(6), 7: prose(6), None: "no id"}
    docs_df = documents(spark, [*texts.items(), (6, prose(6))])
    samples_by_doc = defaultdict(list)
    for row in records(sample_segmentations(docs_df, MODEL_PATH)):
        assert row["round_trip"] and library.decode(row["ids"]) == (
            texts[row["doc_id"]] or ""
        )
        assert (
            row["log_prob"] <= 0
            and math.isfinite(row["log_inclusion"])
            and row["log_inclusion"] <= 0
        )
        samples_by_doc[row["doc_id"]].append(tuple(row["ids"]))
    assert {
        doc_id: len(set(samples)) for doc_id, samples in samples_by_doc.items()
    } == {1: 1, 2: 1, 3: 1, 4: 3, 5: 3, 6: 3, 7: 3, None: 3}
    assert len(samples_by_doc[6]) == 6 and not set(samples_by_doc[6]) & set(
        samples_by_doc[7]
    )

    single_doc_df, reseeded_df = (
        sample_segmentations(docs_df.filter("doc_id = 7"), MODEL_PATH, seed=seed)
        for seed in (0, 1)
    )
    assert (
        [tuple(row["ids"]) for row in records(single_doc_df)]
        == samples_by_doc[7]
        != [tuple(row["ids"]) for row in records(reseeded_df)]
    )
    assert sample_segmentations(documents(spark, []), MODEL_PATH).isEmpty()


def test_decode_pieces_handles_valid_empty_and_invalid_ids(spark, library):
    # The last three ID lists are intentionally invalid.
    id_lists = [
        [1, *library.encode(" Héllo\n語"), 2],
        None,
        [],
        [10**6],
        [None],
        [library.piece_to_id("<0xC3>")],
    ]
    df = table(
        spark,
        "id int, ids array<int>, text string",
        [(n, ids, "old") for n, ids in enumerate(id_lists)],
    )
    decoded = collect_tuples(decode_pieces(df, MODEL_PATH), "id", "text")
    assert [text for _, text in decoded] == [" Héllo\n語", "", "", *"\ufffd" * 3]


def test_plan_round_trips_every_document(spark, tables, library):
    texts = stored(tables, "documents", "doc_id", "text")
    result = records(plans.sampled_segmentations(spark, tables))
    assert {row["doc_id"] for row in result} == set(texts)
    assert (
        len({(row["doc_id"], *row["ids"]) for row in result})
        == len(result)
        > 2.5 * len(texts)
    )
    assert all(
        row["round_trip"] and library.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        for row in result
    )
