"""Unit tests for the column expressions, with hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallybrook.functions import text
from tallybrook.functions.addresses import address_parts
from tallybrook.functions.descriptors import (
    Rule,
    expand_prefixes,
    lookup_name,
    strip_prefixes,
)
from tallybrook.functions.similarity import score_above
from tallybrook.functions.strict_json import cast_to_schema_sql, with_parsed_json
from tallybrook.reports.descriptors import parse_unresolved_descriptors, rule_verdicts
from tests import brute_force
from tests.support import make_df, rule, transaction, values

PREFIXES = [
    Rule("ABM-", ""),
    Rule("TST*"),
    Rule("DD *DASH ", "Dash: "),
    Rule("DD *", ""),
    Rule("DASH: X", "$1\\"),
]

CASES = {
    "trim": (
        text.trim,
        {"\u00a0\t a b\n\u2003": "a b", "\u200ba": "\u200ba", None: None},
    ),
    "name_key": (
        text.name_key,
        {
            "Café Bar": "caf bar",
            "***": "",
            None: "",
            " A\u00a0&\tB's ": "a bs",
            "Лавка 7": "7",
        },
    ),
    "wide_key": (
        text.wide_key,
        {"Café  Bar!": "café bar", "a\tb\u00a0c": "abc", "Лавка 7": "лавка 7"},
    ),
    "is_redacted": (
        text.is_redacted,
        {
            None: True,
            "": True,
            " ": False,
            "    *    ": True,
            "***abcdefg": False,
            "***abcdef": True,
            "🧾🧾*": True,
        },
    ),
    "unmasked_base": (
        text.unmasked_base,
        {"UNITED *** X*": "UNITED", "**a": "", " plain ": "plain"},
    ),
    "title_case": (
        text.title_case,
        {
            "TRADER JOE'S": "Trader Joe'S",
            "7-eleven store": "7-Eleven Store",
            "A1B CAFÉ ЛЕС": "A1B Café Лес",
            "": "",
        },
    ),
    "strip_prefixes": (
        lambda column: strip_prefixes(column, PREFIXES),
        {
            " abm-Tst*Deli": "Deli",
            "TST*ABM-Deli": "ABM-Deli",
            "ABM- TST*Deli": "TST*Deli",
            "DD\t *DASH  Wok": "Wok",
        },
    ),
    "expand_prefixes": (
        lambda column: expand_prefixes(column, PREFIXES),
        {
            "ABM-DD *DASH Wok **": "Dash: Wok",
            "DD *DASH": "DASH",
            "DD *DASH xy": "$1\\y",
            "TST*": "",
            "Deli*": "Deli",
        },
    ),
    "no_rules": (
        lambda column: expand_prefixes(strip_prefixes(column, []), []),
        {" TST*Deli ": "TST*Deli"},
    ),
    "lookup_name": (
        lambda column: lookup_name(column, PREFIXES),
        {
            "ABM-TST*Deli SF": "TST*Deli",
            "Deli Sf": "Deli Sf",
            "Deli HOUSE": "Deli HOUSE",
            " TST* ": " TST* ",
        },
    ),
    "address_parts": (
        address_parts,
        {
            "1 Pier Rd, Half Moon Bay, CA 94019-1234, USA": (
                "Half Moon Bay",
                "CA",
                "94019-1234",
            ),
            "3 Mill Ln., Burwell, CAMBRIDGE CB25 0HJ, UK": (
                "Burwell",
                "UK",
                "CB25 0HJ",
            ),
            "Reno, NV, USA": ("Reno", "NV", None),
            "London, UK": ("London", "UK", None),
            "1 Rue X, Paris, France": ("Paris", "France", None),
            **dict.fromkeys(
                ["X, 123 St, CA 94105, USA", "Monaco, Monaco", "12345", "", None]
            ),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_expression(spark, name):
    function, expected = CASES[name]
    assert (
        dict(make_df(spark, text=expected).select("text", function("text")).collect())
        == expected
    )


def test_whitespace_regex_matches_whitespace_character_list(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    spaces = values(
        make_df(spark, text=characters).filter(col("text").rlike(text.SPACE)), "text"
    )
    assert "".join(spaces) == text.SPACE_CHARACTERS


def test_key_normalization_is_idempotent(spark, awkward):
    ledger_df = spark.read.parquet(f"{awkward}/ledger.parquet")
    for key_fn in (text.name_key, text.wide_key):
        assert ledger_df.filter(key_fn(key_fn("name")) != key_fn("name")).isEmpty()


@given(
    st.text("abc ", max_size=14),
    st.text("abc ", max_size=14),
    st.sampled_from([0.0, 0.5, 0.85]),
)
def test_similarity_score_matches_difflib(query, target, threshold):
    expected = brute_force.score(query, target)
    assert score_above(query, target, threshold) == (
        expected if expected > threshold else None
    )


def test_json_parser_accepts_only_a_single_complete_object(spark):
    # Synthetic inputs that are deliberately malformed or not a single JSON object.
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        '{"a": 1}}',
        None,
    ]
    valid = [" {} ", '{"a": 1, "a": 2}', '{"a": {"b": []}}', '{"inner": 5}']
    parsed_df = with_parsed_json(
        make_df(spark, text=invalid + valid),
        "text",
        {"a": "int", "inner": {"b": "int"}},
        "entry",
    )
    assert values(parsed_df.filter("entry IS NOT NULL"), "text") == sorted(valid)


def test_json_type_mismatches_become_null(spark):
    schema = {
        "t": "string",
        "n": "decimal(18,2)",
        "i": "bigint",
        "d": "date",
        "b": "boolean",
        "l": ["string"],
    }
    lines = [
        '{"t": "x", "n": 1.5e1, "i": 3, "d": "2024-02-29", "b": false, "l": ["y", 1]}',
        '{"t": 1, "n": "15", "i": 3.5, "d": "2026-02-29", "b": "true", "l": "y"}',
    ]
    parsed_df = with_parsed_json(make_df(spark, text=lines), "text", schema, "entry")
    assert values(
        parsed_df,
        *(cast_to_schema_sql(f"entry.{name}", dtype) for name, dtype in schema.items()),
    ) == [
        ("x", Decimal("15.00"), 3, date(2024, 2, 29), False, ["y", None]),
        (None,) * 6,
    ]


def test_descriptors_are_parsed_into_components(spark, tables):
    expected = [
        ("", "", None, None, "empty", False),
        ("***************", "***************", None, None, "raw", False),
        ("AB **************", "AB **************", None, None, "raw", False),
        ("BURGERS 94105-1234", "Burgers", None, None, "regex_cleaned", True),
        ("Harbor Garage", "Harbor Garage", None, None, "already_clean", True),
        ("PIZZA CA 94105", "Pizza Ca", None, None, "regex_cleaned", True),
        ("SKYWAYS **************", "SKYWAYS", None, None, "redacted_base", False),
        ("SQ *RED KETTLE CA", "Red Kettle", "SQ", None, "prefix_stripped", True),
        (
            "abm-350 HARBOR GARAGE",
            "Harbor Garage",
            "ABM",
            "350",
            "prefix_stripped",
            True,
        ),
    ]
    ledger = [transaction(f"t{i}", row[0]) for i, row in enumerate(expected)]
    source = tables(
        ledger=ledger, rule_entries=[rule("processor", "SQ"), rule("processor", "ABM")]
    )
    parsed_df = parse_unresolved_descriptors(spark, source)
    assert (
        values(
            parsed_df, "raw_name", "cleaned", "prefix", "store_number", "method", "ok"
        )
        == expected
    )


def test_verdicts_follow_rule_precedence(spark, tables):
    expected = {
        (None, ""): ("empty", None, 0.0),
        ("QM 7", "Bank Name"): ("mapping", "Curated", 1.0),
        ("_note", "None"): ("already_clean", "None", 0.95),
        ("QM 8", "ABC*Shop"): ("parsed", "Quill 8", 0.7),
        ("QM 8 *******", None): ("redacted_base", "Quill 8", 0.4),
        ("AB ***** C", None): ("redacted", None, 0.0),
        ("********", None): ("unresolvable", None, 0.0),
    }
    source = tables(
        ledger=[
            transaction(f"t{i}", name, merchant_name=merchant_name)
            for i, (name, merchant_name) in enumerate(expected)
        ],
        rule_entries=[
            rule("name_mapping", "QM 7", "Curated"),
            rule("name_mapping", "_note", "A comment"),
            rule("expand_prefix", "QM ", "Quill "),
        ],
    )
    verdicts = values(
        rule_verdicts(spark, source),
        "transaction_id",
        "method",
        "resolved_name",
        "confidence",
    )
    assert [verdict[1:] for verdict in verdicts] == list(expected.values())
