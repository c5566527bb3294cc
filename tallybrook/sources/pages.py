"""Parsers for raw bank API responses: change feed, transaction history and balance snapshot pages.

All functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from tallybrook.functions.strict_json import cast_to_schema_sql, with_parsed_json
from tallybrook.sources.quarantine import build_quarantine_rows
from tallybrook.sources.schemas import BANK_EXTRAS_SCHEMA, LEDGER_SCHEMA, MONEY, TEXT

RECORD_SCHEMA = {
    "transaction_id": TEXT,
    "account_id": TEXT,
    "amount": MONEY,
    "iso_currency_code": "variant",
    "date": "date",
    "authorized_date": "date",
    "name": TEXT,
    "merchant_name": TEXT,
    "category": [TEXT],
    "category_id": TEXT,
    "pending": "boolean",
    "payment_channel": TEXT,
    "personal_finance_category": {"primary": TEXT},
    "merchant_id": TEXT,
    "merchant_entity_id": TEXT,
    "location": {
        **dict.fromkeys(["address", "city", "region", "postal_code", "country"], TEXT),
        "lat": "double",
        "lon": "double",
    },
    **BANK_EXTRAS_SCHEMA,
}
API_BALANCES_SCHEMA = {"current": MONEY, "available": MONEY}
SNAPSHOT_SCHEMA = {"accounts": [{"account_id": TEXT, "balances": API_BALANCES_SCHEMA}]}

# Entry columns, and the source field paths for columns that the bank API names differently.
ENTRY_COLUMNS = (*LEDGER_SCHEMA, *BANK_EXTRAS_SCHEMA)
_BANK_FIELD_PATHS = {
    "currency": "iso_currency_code",
    "personal_finance_category": "personal_finance_category.primary",
    "bank_merchant_id": "merchant_id",
    "loc_address": "location.address",
    "loc_city": "location.city",
    "loc_region": "location.region",
    "loc_postal": "location.postal_code",
    "loc_country": "location.country",
    "loc_lat": "location.lat",
    "loc_lng": "location.lon",
}
DEFAULT_CURRENCY = "USD"
SYNC_LISTS = ("added", "modified", "removed")


def _get_field_path(column: str) -> list[str]:
    return _BANK_FIELD_PATHS.get(column, column).split(".")


def _build_entry_column_sql(column: str) -> str:
    """Build the SQL to extract and cast one column from a raw `record`. Removals only have a transaction_id."""
    field = ".".join(["record", *_get_field_path(column)])
    cast_sql = cast_to_schema_sql(
        field,
        (
            TEXT
            if column == "currency"
            else reduce(dict.get, _get_field_path(column), RECORD_SCHEMA)
        ),
    )
    overrides = {
        "currency": f"if({field} IS NULL, '{DEFAULT_CURRENCY}', {cast_sql})",
        "category": f"if(size({field}) > 0, {cast_sql}, NULL)",
        "pending": f"if({cast_sql}, 1, 0)",
    }
    if column == "transaction_id":
        return f"{cast_sql} AS {column}"
    return f"if(list_name != 'removed', {overrides.get(column, cast_sql)}, NULL) AS {column}"


def deduplicate_pages(pages_df: DataFrame, *endpoints: str) -> DataFrame:
    """Filter pages to the given endpoints and deduplicate them by page_id."""
    return pages_df.filter(col("endpoint").isin(*endpoints)).dropDuplicates(["page_id"])


def parse_pages(pages_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse each page and add its `status` (good, error or malformed), `next_cursor` and uncast `records`.

    Only the fields needed for the given entry `columns` are parsed. The records of a sync page are listed in the
    order they must be applied: added, modified, removed.
    """
    record_schema = {
        _get_field_path(column)[0]: RECORD_SCHEMA[_get_field_path(column)[0]]
        for column in columns
    }
    page_schema = {
        "error": "variant",
        "next_cursor": TEXT,
        **dict.fromkeys([*SYNC_LISTS, "transactions"], [record_schema]),
    }
    status_sql = "CASE WHEN page IS NULL THEN 'malformed' WHEN page.error IS NOT NULL THEN 'error' ELSE 'good' END"
    changes_sql = ", ".join(f"coalesce(page.{name}, array())" for name in SYNC_LISTS)
    records_sql = f"CASE endpoint WHEN 'sync' THEN concat({changes_sql}) WHEN 'history' THEN page.transactions END"
    return with_parsed_json(
        pages_df, "body", page_schema, "page", any_value_as_text=True
    ).selectExpr(
        "*",
        f"{status_sql} AS status",
        "page.next_cursor",
        f"if(page.error IS NULL, {records_sql}, NULL) AS records",
    )


def extract_page_entries(
    pages_df: DataFrame,
    columns: Iterable[str] = ENTRY_COLUMNS,
    keep_pages_without_entries: bool = False,
) -> DataFrame:
    """Explode valid pages into one typed row per record; `ordinal` is the record's index within the whole page.

    With `keep_pages_without_entries`, an empty or invalid page yields one row with a null ordinal, and an invalid
    page retains its raw body in `bad_body`, so a job can account for every page with a single parse.
    """
    passthrough_columns = [
        "page_id",
        "item_id",
        "endpoint",
        "fetched_at",
        "status",
        "next_cursor",
    ]
    explode_func = "posexplode_outer" if keep_pages_without_entries else "posexplode"
    list_name_sql = """CASE WHEN ordinal IS NULL THEN NULL WHEN endpoint = 'history' THEN 'transactions'
        WHEN ordinal < added THEN 'added' WHEN ordinal < added + modified THEN 'modified' ELSE 'removed' END"""
    list_offset_sql = "CASE list_name WHEN 'modified' THEN added WHEN 'removed' THEN added + modified ELSE 0 END"
    return (
        parse_pages(pages_df, columns)
        .selectExpr(
            *passthrough_columns,
            "if(status = 'good', NULL, body) AS bad_body",
            "coalesce(array_size(page.added), 0) AS added",
            "coalesce(array_size(page.modified), 0) AS modified",
            "records",
        )
        .selectExpr(
            "* EXCEPT (records)", f"{explode_func}(records) AS (ordinal, record)"
        )
        .selectExpr("*", f"{list_name_sql} AS list_name")
        .selectExpr("*", f"ordinal - {list_offset_sql} AS position")
        .selectExpr(
            *passthrough_columns,
            "bad_body",
            "ordinal",
            "list_name",
            "position",
            *map(_build_entry_column_sql, columns),
        )
    )


def extract_balance_entries(pages_df: DataFrame) -> DataFrame:
    """Return one row per account in each balance snapshot."""
    snapshots_df = with_parsed_json(
        pages_df.filter("endpoint = 'balance'"),
        "body",
        SNAPSHOT_SCHEMA,
        "page",
        any_value_as_text=True,
    )
    return snapshots_df.selectExpr(
        "page_id", "posexplode(page.accounts) AS (position, account)"
    ).selectExpr(
        "page_id",
        "position",
        f"{cast_to_schema_sql('account.account_id', TEXT)} AS account_id",
        *(
            f"{cast_to_schema_sql(f'account.balances.{name}', schema)} AS {name}_balance"
            for name, schema in API_BALANCES_SCHEMA.items()
        ),
    )


def quarantine_invalid_entries(entries_df: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid pages and for entries flagged with a `problem`."""
    content = when(isnull("ordinal"), col("bad_body")).otherwise(
        to_json(struct(*LEDGER_SCHEMA))
    )
    return build_quarantine_rows(
        entries_df,
        "bank_pages",
        "page_id",
        content,
        concat_ws("/", "list_name", "position"),
    )


def bad_pages(entries_df: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid pages, given entries extracted with `keep_pages_without_entries`."""
    flagged_df = entries_df.withColumn("problem", nullif("status", lit("good")))
    return build_quarantine_rows(flagged_df, "bank_pages", "page_id", "bad_body")
