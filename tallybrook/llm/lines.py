"""Column expressions for line-level text processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
)


def remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at the given zero-based positions, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    # Bind the split to a lambda argument so it runs once; as a plain column, Spark would re-evaluate it per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]
