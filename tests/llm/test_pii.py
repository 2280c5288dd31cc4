"""Test PII detection against reference regexes. All names, addresses, numbers and secrets here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from made_up import documents, prose, records, stored, preserves_input_columns
from support import physical_plan, collect_tuples

from wickline.llm import label_model, plans
from wickline.llm.pii import BASE_KINDS, find_pii, fit_pii, mask_pii


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


def detect_spans(spark, texts):
    docs = documents(spark, enumerate(texts))
    result = records(find_pii(docs, fit_pii(docs)))
    result.sort(key=lambda row: row["doc_id"])
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        for row in result
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [*"@.+- ()_a1🙂é\n", "255", "256", "007", "1.2.3.4", "a@b.c"]
    fragments += ["4111111111111111", "+44 20 7946", "0958", "0" * 12]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts.append(" x ".join(texts))
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        assert sorted(span for span in spans if span[0] in BASE_KINDS) == sorted(
            reference_base_spans(text)
        ), text
    assert {kind for kind, *_ in reference_base_spans(texts[-1])} == set(BASE_KINDS)


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    y_true = rng.choice([-1, 1], (40_000, 1))
    votes = (
        y_true
        * np.where(rng.random((40_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((40_000, 5)) < 0.6)
    )
    reliabilities = label_model.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.015)
    weighted_vote = label_model.posterior(votes, reliabilities) > 0.5
    majority_vote = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_vote == (y_true[:, 0] > 0))
        > np.mean(majority_vote == (y_true[:, 0] > 0)) + 0.02
    )


def test_logistic_regression_recovers_true_weights():
    features = np.random.default_rng(0).integers(-1, 2, (200, 3)).astype(float)
    true_weights = np.array([2.0, -1.0, 0.0])
    targets = 1 / (1 + np.exp(-features @ true_weights))
    weights = label_model.fit_logistic(
        features, targets, np.full(200, 1e6), np.full(3, 5.0)
    )
    assert weights == pytest.approx(true_weights, abs=1e-4)


def test_model_detects_additional_pii_without_false_positives(spark):
    cases = [
        ("Dear {}, thank you", "Maria Schneider", "name"),
        ("signed by {} today", "Zorbel Smith", "name"),
        ("she lives at {} now", "12 Maple Street", "address"),
        ("SSN: {}.", "123-45-6789", "identity"),
        ("please call {} soon", "(212) 555-0147", "telephone"),
        ("born on {} in town", "1984-03-07", "birthdate"),
        ("my card is {} thanks", "3782 822463 10005", "account"),
        ("IBAN {} please", "DE89 3704 0044 0532 0130 00", "iban"),
        ("set password={} there", "c0ffee15made0up0", "secret"),
        ("visit the {} soon", "National Science Foundation", None),
        ("see commit {} there", "9fceb02d0ae5", None),
        ("your order {} shipped", "1234567890123456", None),
        ("about {} people came", "12345678", None),
        ("released on {} at last", "2021-05-04", None),
    ]
    texts = [
        f"{prose(n, 8)}. {template.format(value)} {prose(-n, 8)}"
        for n, (template, value, _) in enumerate(cases * 10)
    ]
    for text, spans, (_, value, kind) in zip(
        texts, detect_spans(spark, texts), cases * 10
    ):
        assert [(span_kind, text[start:end]) for span_kind, start, end in spans] == (
            [(kind, value)] if kind else []
        ), text


def test_edge_cases(spark):
    expected_by_input = {
        None: None,
        "": "",
        "🙂 a@b.example\ufeff é 10.0.0.1": "🙂 <EMAIL>\ufeff é <IP>",
        "4111111111111111@b.example!": "<EMAIL>!",
        "+1 (212) 555-0147 4111111111111111": "<TELEPHONE> <ACCOUNT>",
        "é a@b.example " * 30_000: "é <EMAIL> " * 30_000,
        **{
            long_text: long_text
            for long_text in (
                "7" * 300_000,
                "1 " * 150_000,
                "a" * 300_000 + " @",
                "+1" + "(" * 300_000,
            )
        },
        "a@" + "b." * 100_000 + "c": "<EMAIL>",
    }
    docs = documents(
        spark,
        [*enumerate(expected_by_input), (None, "x@y.example"), (None, "x@y.example")],
    )
    result = mask_pii(docs, fit_pii(docs))
    assert [text for _, text in collect_tuples(result, "doc_id", "text")] == [
        *expected_by_input.values(),
        "<EMAIL>",
        "<EMAIL>",
    ]
    assert (
        preserves_input_columns(result, docs)
        and detect_spans(spark, []) == []
        and detect_spans(spark, [None, ""]) == [[], []]
    )


def test_plan_matches_reference_regexes_without_python_udf_or_shuffle(spark, tables):
    texts = stored(tables, "documents", "doc_id", "text")
    result = plans.personal_data(spark, tables)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result))
    rows = records(result)
    assert len(rows) == len(texts) and any("secret" in row["spans"] for row in rows)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        base_spans = [":".join(map(str, span)) for span in reference_base_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        assert row["spans"].startswith(",".join(base_spans)) and (
            re.search("[0-9]|AKIA", text) or not row["spans"]
        )
