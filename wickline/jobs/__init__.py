"""Jobs that read and write stored tables. The run date is always passed in, never read from the system clock."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """The rows written by a job and the row counts it reports."""

    rows: DataFrame
    counts: Mapping[str, int]


def store(
    job_name: str, rows: DataFrame, append: Callable[[DataFrame], None], **counts: int
) -> JobResult:
    """Append a batch unless it is empty.

    The batch is materialized first: it usually holds the rows missing from the target table, so recomputing it
    after the append would give a different result.
    """
    batch = materialize(rows, job_name)
    counts["stored"] = batch.count()
    if counts["stored"]:
        append(batch)
    log.info("%s: %s", job_name, counts)
    return JobResult(batch, counts)
