"""Test benchmark leak detection against a reference edit distance. All texts are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import (
    documents,
    prose,
    records,
    replace_random_words,
    stored,
    preserves_input_columns,
    with_conflicting_columns,
    words,
)
from support import table, collect_tuples

from wickline.llm import plans
from wickline.llm.decontamination import (
    MatchRule,
    WalkHashes,
    best_alignment,
    decontaminate,
    embed,
    find_leaks,
)
from wickline.llm.hashing import random_odd_multipliers


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, "item_id long, text string", items))


def edit_distance(item, text, anywhere=True):
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(item, n_edits, rng):
    item = list(item)
    for _ in range(n_edits):
        pos = rng.randrange(len(item))
        new_word = f"x{rng.randrange(10**6)}"
        item[pos : pos + 1] = rng.choice([[new_word], [], [new_word, item[pos]]])
    return item


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_best_alignment_minimizes_edit_distance(item, text):
    edits, start, end = best_alignment(np.array(item), np.array(text))
    assert (
        edits
        == edit_distance(item, text)
        == edit_distance(item, text[start:end], anywhere=False)
    )


def test_embedding_keeps_hamming_distance_low_for_shifted_sequence():
    rng = np.random.default_rng(1)
    sequence = random_odd_multipliers(rng, 61, np.uint32)
    embedded = embed(
        np.array([sequence[:-1], sequence[1:]]), WalkHashes.draw(rng, 60, 300).coins
    )
    assert np.median((embedded[:, :, 0] != embedded[:, :, 1]).sum(axis=1)) < 15


def test_meets_target_recall_at_max_edits_without_false_positives(spark):
    rng, rule = random.Random(3), MatchRule()
    items = [
        words(i, size) for i, size in enumerate([8, 14, 20, 33, 47, 64, 65, 200] * 4)
    ]
    cases = [(i % len(items), i >= 480) for i in range(560)]
    texts = [
        words(("before", doc_id), doc_id % 7)
        + apply_random_edits(
            items[item_id],
            rule.allowed_edits(len(items[item_id])) * (3 if over_limit else 1),
            rng,
        )
        + words(("after", doc_id), doc_id % 5)
        for doc_id, (item_id, over_limit) in enumerate(cases)
    ]
    distances = {
        (doc_id, item_id): edit_distance(items[item_id], texts[doc_id])
        for doc_id, (item_id, _) in enumerate(cases)
    }
    expected = {
        (*pair, edits)
        for pair, edits in distances.items()
        if edits <= rule.allowed_edits(len(items[pair[1]]))
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs, benchmark(spark, enumerate(map(" ".join, items))), rule, block_chars=6000
    )
    actual = set(collect_tuples(leaks, "doc_id", "item_id", "edits"))
    assert (
        actual <= expected
        and len(actual) >= rule.target_recall * len(expected)
        and len(expected) < 520
    )


def test_edge_cases(spark):
    item = prose("item", 30)
    reformatted = "“" + item.upper().replace(" ", ",\n", 5) + "”"
    long_text = f"{prose('long', 300_000)} {replace_random_words(item, 1, 0)} and {item} and {item}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"é {reformatted}"),
        (3, f"é {reformatted}"),
        (None, item),
        (5, long_text),
        (6, prose(6)),
    ]
    docs = documents(spark, rows)
    items = benchmark(
        spark, [(None, item), (None, item), (1, None), (2, ""), (3, prose(6, 4))]
    )
    match_start = long_text.index(item)
    assert collect_tuples(find_leaks(docs, items)) == [
        *[(3, None, 30, 0, 3, len(reformatted) + 1)] * 2,
        (5, None, 30, 0, match_start, match_start + len(item)),
        (None, None, 30, 0, 0, len(item)),
    ]
    clean_df = decontaminate(docs, items, block_chars=10)
    assert collect_tuples(clean_df, "doc_id") == [
        (1,),
        (2,),
        (6,),
    ] and preserves_input_columns(clean_df, docs)
    assert (
        find_leaks(docs, benchmark(spark, [])).isEmpty()
        and find_leaks(documents(spark, []), items).isEmpty()
    )


def test_rejects_invalid_edit_rate():
    with pytest.raises(ValueError, match="edit_rate"):
        MatchRule(edit_rate=0.6)


def test_plan_finds_all_verbatim_items_and_respects_edit_limit(spark, tables):
    texts = stored(tables, "documents", "doc_id", "text")
    items = stored(tables, "benchmark", "item_id", "text")
    result = records(plans.benchmark_leaks(spark, tables))
    assert len(result) == len(texts) and any(row["contaminated"] for row in result)
    for row in result:
        text = texts[row["doc_id"]] or ""
        verbatim_ids = {item_id for item_id, item in items.items() if item in text}
        assert verbatim_ids <= set(row["item_ids"]) and row["contaminated"] == bool(
            row["item_ids"]
        )
        for item_id in set(row["item_ids"]) - verbatim_ids:
            item_words, doc_words = (
                re.findall(r"[^\W_]+", value.lower())
                for value in (items[item_id], text)
            )
            assert edit_distance(item_words, doc_words) <= MatchRule().allowed_edits(
                len(item_words)
            )
