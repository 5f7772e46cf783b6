"""Row counts and other metrics reported by jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """Input and output row counts, plus job-specific metrics keyed by name."""

    job: str
    rows_in: int
    rows_out: int
    details: Mapping[str, Any]


def report(job: str, rows_in: int, rows_out: int, **details: Any) -> JobReport:
    """Log a job's metrics and return them as a ``JobReport``."""
    log.info("%s read %d rows and wrote %d %s", job, rows_in, rows_out, details or "")
    return JobReport(job, rows_in, rows_out, details)
