"""Parse single-line addresses into city, region and postcode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallybrook.functions.text import SPACE

# Patterns for the supported address components.
PLAIN = rf"\A[A-Za-z{SPACE}.'-]+\z"
COUNTRY = rf"\A[A-Za-z{SPACE}]+\z"
US_STATE = r"\A[A-Z]{2}\z"
US_STATE_AND_ZIP = rf"\A[A-Z]{{2}}{SPACE}+(\d{{5}}(?:-\d{{4}})?)\z"
UK_POSTCODE = rf"{SPACE}([A-Z]{{1,2}}\d[\dA-Z]?{SPACE}*\d[A-Z]{{2}})\z"
US_NAMES = ("USA", "US")
UK_NAMES = ("UK", "United Kingdom")


def address_parts(address: str) -> Column:
    """Parse the comma-separated column `address` into a (city, region, postcode) struct; null if no format matches.

    Formats are tried in order: `City, ST 12345` anywhere; `City, ST, USA`; `Town, POST TOWN AB1 2CD, UK`; `Town, UK`;
    and `City, Country`. Outside the US the region is the country.
    """

    def struct_sql(city: str, region: str, postcode: str = "string(NULL)") -> str:
        return f"struct({city} AS city, {region} AS region, {postcode} AS postcode)"

    last, second_last, third_last = (
        f"try_element_at(pieces, -{offset})" for offset in (1, 2, 3)
    )
    zip_struct = struct_sql(
        "pieces[i - 1]",
        "left(piece, 2)",
        f'regexp_extract(piece, r"{US_STATE_AND_ZIP}")',
    )
    has_zip = (
        f'piece RLIKE r"{US_STATE_AND_ZIP}" AND get(pieces, i - 1) RLIKE r"{PLAIN}"'
    )
    zip_match = f"get(array_compact(transform(pieces, (piece, i) -> if({has_zip}, {zip_struct}, NULL))), 0)"
    uk_postcode = f'regexp_extract({second_last}, r"{UK_POSTCODE}")'
    suffix_match = f"""CASE
        WHEN {last} IN {US_NAMES} AND {second_last} RLIKE r"{US_STATE}" AND {third_last} RLIKE r"{PLAIN}"
            THEN {struct_sql(third_last, second_last)}
        WHEN {last} IN {UK_NAMES} AND size(pieces) >= 4 AND {uk_postcode} != ''
            THEN {struct_sql(third_last, "'UK'", uk_postcode)}
        WHEN {last} IN {UK_NAMES} AND size(pieces) >= 3 AND {second_last} RLIKE r"{PLAIN}"
            THEN {struct_sql(second_last, "'UK'")}
        WHEN {last} RLIKE r"{COUNTRY}" AND {second_last} RLIKE r"{PLAIN}" AND lower({second_last}) != lower({last})
            THEN {struct_sql(second_last, last)}
        END"""
    trimmed = rf"regexp_replace({address}, r'\A{SPACE}+|{SPACE}+\z', '')"
    components = f"split({trimmed}, r'{SPACE}*,{SPACE}*')"
    return expr(
        f"transform(array({components}), pieces -> coalesce({zip_match}, {suffix_match}))[0]"
    )
