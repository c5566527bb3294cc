"""Ratcliff-Obershelp similarity, the only metric in this project with no built-in Spark expression."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from tallybrook.session import register_pickle_by_value

register_pickle_by_value(__name__)


def score_above(query: str, target: str, threshold: float) -> float | None:
    """Return the similarity, 2 * matched characters / total length, if it exceeds `threshold`; otherwise None.

    Matches the longest common substring (ties go to the earliest in the query, then in the target), then
    repeats on the text to its left and right. Exits early once the score can no longer exceed the threshold.
    """
    if query == target:
        return 1.0
    total_length = len(query) + len(target)
    max_matches = min(len(query), len(target))
    stack = [(query, target)]
    while 2 * max_matches / total_length > threshold:
        if not stack:
            return 2 * max_matches / total_length
        query_part, target_part = stack.pop()
        max_matches -= min(len(query_part), len(target_part))
        start = match_length = 0
        for end in range(1, len(query_part) + 1):
            if query_part[end - match_length - 1 : end] in target_part:
                match_length += 1
                start = end - match_length
        if match_length:
            before, _, after = target_part.partition(
                query_part[start : start + match_length]
            )
            max_matches += match_length
            for left, right in (
                (query_part[:start], before),
                (query_part[start + match_length :], after),
            ):
                if left and right:
                    max_matches += min(len(left), len(right))
                    stack.append((left, right))
    return None


def similarity_above(query_col: str, target_col: str, threshold: float) -> Column:
    """Apply `score_above` to two non-null string columns using an Arrow UDF."""

    def score_batch(queries: pa.Array, targets: pa.Array) -> pa.Array:
        pairs = zip(
            queries.to_numpy(zero_copy_only=False),
            targets.to_numpy(zero_copy_only=False),
        )
        return pa.array([score_above(a, b, threshold) for a, b in pairs], pa.float64())

    # Marked non-deterministic only so that a filter on the score does not evaluate the UDF a second time.
    return arrow_udf(score_batch, DoubleType()).asNondeterministic()(
        query_col, target_col
    )
