"""End-to-end example of training a model and scoring requests, as a template for users' own models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame

from wickline.models import classifier, scoring
from wickline.sources.bar_files import SAMPLE_CLASSES, SAMPLE_FEATURES

log = logging.getLogger(__name__)


def train_starter_model(samples: DataFrame, is_holdout: Column, path: str) -> DataFrame:
    """Train the classifier, save it to a new folder, and classify the hold-out samples with the reloaded model."""
    classifier.fit_classifier(samples.filter(~is_holdout), SAMPLE_FEATURES).save(path)
    predictions = classifier.classify(
        samples.filter(is_holdout), PipelineModel.load(path), len(SAMPLE_CLASSES)
    )
    log.info("hold-out accuracy: %s", classifier.accuracy(predictions))
    return predictions


def answer_requests(
    request_log: DataFrame, scorer: scoring.Scorer, features: Sequence[str]
) -> DataFrame:
    """Score the logged prediction requests, returning each input row with its status, features and `prediction`."""
    request_bodies = request_log.filter("endpoint = 'predict'").select(
        "call_id", "body"
    )
    return scoring.score(
        scoring.explode_requests(request_bodies, features), scorer, features
    )
