"""Boolean trigram queries that every match of a regular expression satisfies (Cox, 2012).

A trigram is three bytes of UTF-8, with A-Z lowercased, packed into one integer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _parser
from typing import NamedTuple

# Subpatterns that can match more strings than this are not expanded into an exact set.
MAX_EXACT_STRINGS = 15
_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")

ExactStrings = set[bytes] | None


class Query(NamedTuple):
    """An AND (if `needs_all`) or OR over `parts`, which are trigrams or nested queries."""

    needs_all: bool
    parts: tuple[Query | int, ...]


# Matches every text. Used for patterns with no required trigrams.
MATCH_ALL = Query(True, ())


def _all_of(parts: Iterable[Query | int]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _query_from_strings(strings: set[bytes]) -> Query:
    return _any_of(
        _all_of(
            int.from_bytes(string[i : i + 3], "big") for i in range(len(string) - 2)
        )
        for string in sorted(strings)
    )


def _union_strings(choices: Iterable[ExactStrings]) -> ExactStrings:
    strings: set[bytes] = set()
    for choice in choices:
        if choice is None or len(strings := strings | choice) > MAX_EXACT_STRINGS:
            return None
    return strings


def _concat_strings(parts: Iterable[ExactStrings]) -> ExactStrings:
    strings = {b""}
    for part in parts:
        if part is None or len(strings) * len(part) > MAX_EXACT_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in part}
    return strings


def _alternatives(opcode: str, args: tuple) -> list | None:
    """Return the node sequences of a group or alternation. Groups with Unicode case rules are treated as opaque."""
    if opcode == "SUBPATTERN" and not args[1] & re.UNICODE:
        return [args[3]]
    return args[1] if opcode == "BRANCH" else None


def _exact_strings(node: tuple) -> ExactStrings:
    """Return all strings that a node can match, or None if there are too many."""
    opcode, args = str(node[0]), node[1]
    if opcode in ("LITERAL", "RANGE"):
        low, high = (args, args) if opcode == "LITERAL" else args
        return _union_strings(
            {chr(code).encode(errors="replace").lower()}
            for code in range(low, high + 1)
        )
    if opcode == "IN":
        return _union_strings(map(_exact_strings, args))
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {b""}
    if opcode in _REPEAT_OPCODES and args[1] <= MAX_EXACT_STRINGS:
        body = _concat_strings(map(_exact_strings, args[2]))
        return _union_strings(
            _concat_strings([body] * repeats) for repeats in range(args[0], args[1] + 1)
        )
    alternatives = _alternatives(opcode, args)
    return alternatives and _union_strings(
        _concat_strings(map(_exact_strings, nodes)) for nodes in alternatives
    )


def _node_query(node: tuple) -> Query:
    opcode, args = str(node[0]), node[1]
    if opcode in _REPEAT_OPCODES:
        return _sequence_query(list(args[2]) * min(args[0], 3))
    alternatives = _alternatives(opcode, args)
    return _any_of(map(_sequence_query, alternatives)) if alternatives else MATCH_ALL


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Greedily expand runs of nodes into exact string sets and require one string from each set."""
    required, run_strings = [], {b""}
    for node in nodes:
        strings = _exact_strings(node)
        if extended := _concat_strings([run_strings, strings]):
            run_strings = extended
        else:
            required += [
                _query_from_strings(run_strings),
                MATCH_ALL if strings else _node_query(node),
            ]
            run_strings = strings or {b""}
    return _all_of([*required, _query_from_strings(run_strings)])


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Python regex with ASCII case rules. Returns `MATCH_ALL` if no trigram is required."""
    return _sequence_query(_parser.parse(pattern, re.ASCII))
