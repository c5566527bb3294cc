"""Normalized join keys and other text expressions. Whitespace always means Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    upper,
)

Text = Column | str

# Unicode whitespace, as a regex character class and as literal characters.
SPACE = r"\p{IsWhite_Space}"
_SPACE_CODES = [
    *range(9, 14),
    32,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
SPACE_CHARACTERS = "".join(map(chr, _SPACE_CODES))

# A name is considered redacted, and unusable, when more than this percentage of its characters are asterisks.
REDACTED_PERCENT = 30


def trim(text: Text) -> Column:
    return btrim(text, lit(SPACE_CHARACTERS))


def null_to_empty(text: Text) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Text) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def has_text(text: Text) -> Column:
    """Return whether the text is neither null nor empty."""
    return null_to_empty(text) != ""


def normalize_whitespace(text: Text) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def name_key(text: Text) -> Column:
    """Normalize a name to the merchant key: lowercase words of a-z and 0-9. Null becomes ''."""
    return normalize_whitespace(
        regexp_replace(lower(null_to_empty(text)), f"[^a-z0-9{SPACE}]+", "")
    )


def wide_key(text: Text) -> Column:
    """Normalize like `name_key`, but keep all Unicode letters and numbers; only ASCII spaces separate words."""
    return normalize_whitespace(
        regexp_replace(lower(null_to_empty(text)), r"[^\p{L}\p{N} ]+", "")
    )


def raw_name() -> Column:
    """Return the transaction's statement descriptor, falling back to the bank's cleaned name and then ''."""
    return coalesce(empty_to_null("name"), "merchant_name", lit(""))


def is_redacted(text: Text) -> Column:
    """Return whether the text is empty, only asterisks, or more than `REDACTED_PERCENT` percent asterisks."""
    text = null_to_empty(text)
    length = F.length(text)
    asterisk_count = length - F.length(replace(text, lit("*")))
    only_asterisks = (asterisk_count > 0) & (asterisk_count == F.length(trim(text)))
    return (
        (length == 0)
        | (asterisk_count * 100 > length * REDACTED_PERCENT)
        | only_asterisks
    )


def unmasked_base(text: Text) -> Column:
    """Return the trimmed text before the first asterisk."""
    return trim(substring_index(text, "*", 1))


def title_case(text: Text) -> Column:
    """Uppercase the first letter of each run of letters and lowercase the rest."""
    words = split(text, r"(?<!\p{L})(?=\p{L})")
    capitalized = transform(
        words,
        lambda word: concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2)))),
    )
    return array_join(capitalized, "")


def extract_or_null(text: Text, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match; null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, group))
