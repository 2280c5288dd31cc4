"""PII detection and masking with weak supervision. Texts are processed with built-in Spark functions only.

Base rules match email addresses, IP addresses, card numbers and international phone numbers, which are always PII.
Ambiguous matches are candidates: names, street addresses, secrets, dates and other numbers. Regex, gazetteer and
context labeling functions vote on every candidate in the corpus. Expectation-maximisation estimates their
reliabilities from their agreement, and the resulting soft labels are used to train the final classifier.

Fitting scans the corpus once and shuffles only counts. Inference is a single expression per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm import label_model
from wickline.llm.pii_rules import (
    BASE_RULES,
    CANDIDATE_PATTERNS,
    CANDIDATE_REGEX,
    LABELING_FUNCTIONS,
    BINARY_FEATURES,
    BaseRule,
)
from wickline.llm.spans import bind_once, matches, replace_spans, transform_with_max_end

BASE_KINDS = tuple(BASE_RULES)
KINDS = (*BASE_KINDS, *CANDIDATE_PATTERNS)
FEATURES = (
    *LABELING_FUNCTIONS,
    *BINARY_FEATURES,
    *(f"is_{kind}" for kind in CANDIDATE_PATTERNS),
)

# Before training, a candidate needs at least one more positive than negative vote to be accepted.
_INITIAL_BIAS = -0.7


def _make_span(kind: Column, match: Column) -> Column:
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def _find_base_spans(text: Column, kind: str, rule: BaseRule) -> Column:
    valid_matches = F.filter(
        matches(text, rule.pattern), lambda match: rule.is_valid(match["value"])
    )
    return F.when(
        rule.needs(text),
        F.transform(valid_matches, lambda match: _make_span(F.lit(kind), match)),
    ).otherwise(F.array())


def _candidates(text: Column) -> Column:
    def with_kind(match: Column) -> Column:
        kinds = (
            F.when(match["value"].rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in CANDIDATE_PATTERNS.items()
        )
        return match.withField("kind", F.coalesce(*kinds))

    return F.transform(matches(text, CANDIDATE_REGEX), with_kind)


def _extract_features(candidate: Column) -> Column:
    """Build the feature vector in `FEATURES` order: votes (1, -1 or 0) followed by binary flags (1 or 0)."""
    values = [
        rule(candidate)
        for rule in (*LABELING_FUNCTIONS.values(), *BINARY_FEATURES.values())
    ]
    values += [candidate["kind"] == kind for kind in CANDIDATE_PATTERNS]
    return F.array(*(F.coalesce(value.cast("int"), F.lit(0)) for value in values))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


@dataclass(frozen=True)
class PiiModel:
    """Labeling function reliabilities and the classifier's weight for each of `FEATURES`."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def _accepts(self, candidate: Column) -> Column:
        terms = F.zip_with(
            _extract_features(candidate),
            F.lit([self.weights[name] for name in FEATURES]),
            lambda x, w: x * w,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term) > 0

    def spans(self, text: Column) -> Column:
        """Return `start`, `end` and `kind` of all base spans and of accepted candidates not contained in another span."""
        accepted = F.transform(
            F.filter(_candidates(text), self._accepts),
            lambda match: _make_span(match["kind"], match),
        )
        all_spans = F.concat(
            *(_find_base_spans(text, kind, rule) for kind, rule in BASE_RULES.items()),
            accepted,
        )

        def is_base(span: Column) -> Column:
            return span["kind"].isin(*BASE_KINDS)

        def with_sort_key(span: Column) -> Column:
            return F.struct(
                span["start"], -span["end"], ~is_base(span), span.alias("span")
            )

        def drop_nested_candidates(sorted_spans: Column) -> Column:
            nullable_spans = transform_with_max_end(
                sorted_spans,
                lambda span, max_end: F.when(
                    is_base(span) | (span["end"] > max_end), span
                ),
            )
            return F.filter(nullable_spans, lambda span: span.isNotNull())

        return bind_once(
            F.sort_array(F.transform(all_spans, with_sort_key))["span"],
            drop_nested_candidates,
        )


def fit_pii(docs: DataFrame) -> PiiModel:
    """Fit the model on all candidates in the corpus. If there are none, it reduces to a majority vote."""
    features_df = docs.select(
        F.explode(
            F.transform(_candidates(_valid_utf8_text()), _extract_features)
        ).alias("features")
    )
    vector_counts = sorted(features_df.groupBy("features").count().collect())
    features = np.array([vector for vector, _ in vector_counts], float).reshape(
        len(vector_counts), len(FEATURES)
    )
    counts = np.array([count for _, count in vector_counts], float)
    votes = features[:, : len(LABELING_FUNCTIONS)]

    reliabilities = label_model.estimate_reliabilities(votes, counts)
    initial_weights = [
        *label_model.log_odds(reliabilities),
        *[0.0] * len(BINARY_FEATURES),
        *[_INITIAL_BIAS] * len(CANDIDATE_PATTERNS),
    ]
    weights = label_model.fit_logistic(
        features,
        label_model.posterior(votes, reliabilities),
        counts,
        np.array(initial_weights),
    )
    return PiiModel(
        dict(zip(LABELING_FUNCTIONS, reliabilities.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each row, sorted by `start` with longer spans first on ties.

    A null or empty text has no spans. Each row is scanned independently and in full, so null ids and duplicate rows
    are preserved. Base spans of different kinds may overlap, and take precedence over a candidate at the same
    position. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        F.col("doc_id").cast("long"),
        bind_once(_valid_utf8_text(), model.spans).alias("spans"),
    )


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `text` with its kind, such as `<EMAIL>`. All rows, columns and nulls are preserved."""

    def mask_text(text: Column) -> Column:
        return replace_spans(
            text,
            model.spans(text),
            lambda span: F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")),
        )

    return docs.withColumn("text", bind_once(_valid_utf8_text(), mask_text))
