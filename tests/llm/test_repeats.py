"""Test content-defined chunking and repeated passage removal against pure-Python reference implementations."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up import documents, prose, records, stored

from wickline.llm import plans
from wickline.llm.repeats import ChunkingConfig, gear_hash, remove_repeated_passages
from wickline.llm.texts import TextBatch

PROSE = st.builds(prose, st.integers(), st.integers(0, 80))
GEAR_TABLE = [int(gear_hash(np.array([byte], np.uint8))[0]) for byte in range(256)]


def reference_chunk_boundaries(data, config):
    hashes, rolling_hash = [], 0
    for byte in bytes(16) + data:
        hashes.append(
            (rolling_hash := (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16) | 1
        )
    windows = [
        range(start, start + config.window)
        for start in range(16, len(hashes) - config.window + 1)
    ]
    min_hashes = [min(hashes[window.start : window.stop]) for window in windows]
    candidates = sorted(
        {
            pos - 15
            for window, min_hash in zip(windows, min_hashes)
            for pos in window
            if hashes[pos] == min_hash
        }
    )
    boundaries = {
        0,
        len(data),
        *(
            pos
            for prev_pos, pos in pairwise([-99, *candidates])
            if pos - prev_pos >= config.min_chunk
        ),
    }
    return [
        *(
            pos
            for start, end in pairwise(sorted(boundaries))
            for pos in range(start, end, config.max_chunk)
        ),
        len(data),
    ]


def chunks(text):
    data = text.encode()
    return [
        data[start:end]
        for start, end in pairwise(ChunkingConfig().cuts(TextBatch([text])))
    ]


def remove_spans(text, spans):
    boundaries = [0, *(offset for span in spans for offset in span.values()), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


@settings(deadline=None, max_examples=50)
@given(st.lists(PROSE | st.integers(0, 200).map("ab".__mul__), min_size=1, max_size=3))
def test_chunk_boundaries_match_rolling_hash_reference(texts):
    batch = TextBatch(texts)
    boundaries_per_text = [
        offset + np.array(reference_chunk_boundaries(text.encode(), ChunkingConfig()))
        for text, offset in zip(texts, batch.offsets)
    ]
    expected = set(np.concatenate(boundaries_per_text))
    assert ChunkingConfig().cuts(batch).tolist() == sorted(expected)


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    assert (
        len(chunks(text)) > 200
        and len(set(chunks(text)) - set(chunks(f"{text[:900]}new{text[900:]}"))) <= 3
    )


def test_removes_duplicate_passages_from_later_documents_and_keeps_short_lines(spark):
    short_line = prose("line", 14)
    passages = [prose(("passage", n), 55) for n in range(150)]
    texts = [
        f"{short_line}\n{prose(n, 30 + n % 9)} {passages[n % 150]} {prose(-n - 1, 40)}"
        for n in range(300)
    ]
    texts += [f"{short_line}\n{prose(n)}" for n in range(300, 350)]
    result = records(
        remove_repeated_passages(
            documents(spark, enumerate(texts)).repartition(3)
        ).orderBy("doc_id")
    )
    assert sum(row["removed_bytes"] > 0 for row in result[150:300]) >= 147
    assert sum(row["shared_bytes"] > 0 for row in result[:150]) >= 147
    for doc_id, (text, row) in enumerate(zip(texts, result, strict=True)):
        assert row["text"] == remove_spans(text, row["removed"]) and (
            150 <= doc_id < 300 or row["text"] == text
        )
        assert all(
            text[span["start"] : span["end"]] in texts[doc_id - 150]
            for span in row["removed"]
        )
        assert set(row["text"].split()) <= set(text.split())


def test_remove_repeated_passages_edge_cases(spark):
    long_text = prose("long", 300_000)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    repeated_text = f"{prose(7)} {prose(7)}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, prose(5)),
        (5, prose(5)),
        (6, cjk_text),
        (7, f"é{cjk_text}é"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*rows, (None, repeated_text), (8, "a" * 500_000)])
    )
    null_id_text, *texts, deduped_cjk, deduped_char_run = (
        row["text"] for row in records(result_df.orderBy("doc_id"))
    )
    assert texts == ["", "", long_text, "", prose(5), prose(5), cjk_text]
    assert null_id_text.startswith(prose(7)) and len(null_id_text) < 0.7 * len(
        repeated_text
    )
    assert (
        len(deduped_cjk) < 80
        and set(deduped_cjk) <= {"é", *cjk_text}
        and 0 < len(deduped_char_run) < 500
    )
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_plan_matches_single_pass_chunk_deduplication(spark, tables):
    texts = stored(tables, "documents", "doc_id", "text")
    seen_chunks = set()
    result = records(plans.deduplicated_passages(spark, tables).orderBy("doc_id"))
    assert [row["doc_id"] for row in result] == sorted(texts)
    for row in result:
        text, run_lengths = texts[row["doc_id"]] or "", [0]
        for chunk in chunks(text):
            run_lengths[-1:] = (
                [run_lengths[-1] + len(chunk)]
                if chunk in seen_chunks
                else [run_lengths[-1], 0]
            )
            seen_chunks.add(chunk)
        removed_sizes = [
            len(text[span["start"] : span["end"]].encode()) for span in row["removed"]
        ]
        assert all(
            0 <= length - size < 64
            for length, size in zip(
                [length for length in run_lengths if length >= 128],
                removed_sizes,
                strict=True,
            )
        )
        assert row["text"] == remove_spans(text, row["removed"]) and row[
            "removed_bytes"
        ] == sum(removed_sizes)
