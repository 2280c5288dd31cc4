"""End-to-end tests that each stage's output feeds the next. The corpus and its PII are synthetic."""

from made_up import (
    documents,
    prose,
    records,
    replace_random_words,
    preserves_input_columns,
    words,
)
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from support import table, collect_tuples

import corpus_pipeline
from wickline.llm import plans
from wickline.scratch import materialize

BENCHMARK_ITEM = prose("item", 25)
SP_PROCESSOR = SentencePieceProcessor(
    model_file=plans.tokenizer_file(plans.PIECE_MODEL)
)


def store(spark, folder, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_or_modifies_only_targeted_rows(spark, tmp_path):
    junk = {
        i: " ".join(f"{word.upper()}###" for word in words(i, 80))
        for i in range(40, 56)
    }
    texts = {i: prose(i) for i in range(40)} | junk
    texts |= {
        60: replace_random_words(prose(1), 1, 0),
        61: prose(2),
        62: f"{prose(62)} {replace_random_words(BENCHMARK_ITEM, 1, 0)}",
    }
    texts |= {
        63: f"{prose(63)} a@b.example",
        64: None,
        65: "",
        66: prose(66, 100_000),
        None: prose(67),
    }
    folder = store(
        spark,
        tmp_path,
        [*texts.items(), (3, prose(3))],
        [(n, int(n < 40)) for n in range(10, 54)],
    )

    docs = source = plans.read_corpus(spark, folder)
    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(junk), {60, 61}, {62}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, folder), name),
            remaining_ids - dropped_ids,
        )
        assert {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")} == remaining_ids
        assert docs.dtypes == source.dtypes and preserves_input_columns(docs, source)

    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        63: f"{prose(63)} <EMAIL>"
    }
    assert (
        docs.count() == len(expected)
        and dict(collect_tuples(docs, "doc_id", "text")) == expected
    )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    encoded = records(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert {(row["doc_id"], SP_PROCESSOR.decode(row["ids"])) for row in encoded} == {
        (k, v or "") for k, v in expected.items()
    }


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, store(spark, tmp_path, [], []))
    assert result.isEmpty() and result.columns[:3] == ["doc_id", "sample", "ids"]
