"""Test k-NN quality scores against brute force and check accuracy on held-out labels. The junk texts are synthetic."""

import zlib

import numpy as np
import pytest
from made_up import (
    documents,
    prose,
    records,
    stored,
    preserves_input_columns,
    with_conflicting_columns,
    words,
)
from support import table, collect_tuples

from wickline.llm import plans
from wickline.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    term_counts,
)
from wickline.llm.texts import TextBatch


def junk(seed, count=60):
    return " ".join(f"{word.upper()}###" for word in words(seed, count))


def labels(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id long, quality int", rows))


def test_scores_match_brute_force_knn():
    train_labels = np.random.default_rng(0).integers(2, size=200)
    examples = TextBatch([(prose if i % 3 else junk)(i, 20 + i) for i in range(200)])
    model = QualityModel.from_counts(term_counts(examples), train_labels, 12, 5)
    texts = TextBatch([prose(-n) for n in range(1, 30)])
    for vector, score in zip(model.embed(texts), model.scores(texts).to_pylist()):
        cosines = [
            vector @ example / np.linalg.norm(vector) / np.linalg.norm(example)
            for example in model.examples
        ]
        nearest = np.argsort(cosines)[-5:]
        assert score == pytest.approx(
            np.average(train_labels[nearest], weights=np.take(cosines, nearest))
        )


def test_vote_includes_all_tied_neighbours():
    model = QualityModel.from_counts(
        term_counts(TextBatch([prose(1)] * 4 + [junk(1)])),
        np.array([1, 1, 1, 0, 0]),
        4,
        2,
    )
    assert model.scores(TextBatch([prose(1)])).to_pylist() == [0.75]


def test_edge_cases(spark):
    train_rows = [(i, junk(i) if i % 4 == 0 else prose(i)) for i in range(80)]
    long_text = f"{prose('start', 3000)} {junk('rest', 200_000)}"
    edge_case_rows = [
        (100, None),
        (101, ""),
        (102, long_text),
        (103, prose(103)),
        (103, prose(103)),
        (None, junk(104)),
    ]
    label_rows = [(i, int(i % 4 > 0)) for i in range(80)]
    label_rows += [(1, 1), (None, 0), (100, None), (101, 7), (999, 0)]
    model = fit_quality_model(
        documents(spark, train_rows + train_rows[:9] + edge_case_rows),
        labels(spark, label_rows),
    )
    assert len(model.labels) == 80

    docs = documents(spark, edge_case_rows)
    expected = [
        (100, 0.75, 1),
        (101, 0.75, 1),
        (102, 0, 0),
        (103, 1, 1),
        (103, 1, 1),
        (None, 0, 0),
    ]
    assert collect_tuples(score_quality(docs, model)) == expected
    filtered_df = filter_by_quality(docs, model)
    assert collect_tuples(filtered_df, "doc_id") == [
        (100,),
        (101,),
        (103,),
        (103,),
    ] and preserves_input_columns(filtered_df, docs)
    assert score_quality(documents(spark, []), model).isEmpty()


def test_training_set_is_capped_and_may_be_empty(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(30)])
    labels_df = labels(spark, [(n, n % 2) for n in range(30)])
    model, repartitioned_model = (
        fit_quality_model(df, labels_df, max_examples=10)
        for df in (docs, docs.repartition(3))
    )
    assert len(model.labels) == 10 and np.array_equal(
        model.examples, repartitioned_model.examples
    )
    assert set(
        collect_tuples(
            score_quality(docs, fit_quality_model(docs, labels(spark, []))),
            "score",
            "predicted",
        )
    ) == {(0.5, 1)}


def test_plan_is_accurate_on_held_out_labels(spark, tables):
    labels_by_id = stored(tables, "labels", "doc_id", "quality")
    result = records(plans.quality_scores(spark, tables))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in result
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in result
            if row["held_out"] and labels_by_id.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) >= 0.95
    n_train = sum(
        labels_by_id.get(row["doc_id"]) is not None and not row["held_out"]
        for row in result
    )
    assert (
        len(
            plans.train_quality_model(
                spark, plans.read_corpus(spark, tables), tables
            ).labels
        )
        == n_train
    )
