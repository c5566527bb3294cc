"""Invariant checks that jobs run on their output before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_REPORTED_VIOLATIONS = 10


class InvariantError(RuntimeError):
    """Raised when a job's output violates a store invariant. The output is not published."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    if sample_rows := violations.take(MAX_REPORTED_VIOLATIONS):
        raise InvariantError(f"{message}: {sample_rows}")
