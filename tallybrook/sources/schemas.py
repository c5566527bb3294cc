"""Schemas for every table in the store. Timestamps are UTC; a positive amount is money spent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallybrook.functions.strict_json import JsonSchema, to_spark_type

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage settings. `required` tables are external inputs that must exist; others start empty.

    Compacted files are sorted by `order`, so filters on that column can skip most rows using Parquet statistics.
    Columns from the `overlay` table override those of the matching row. Rows with a `stale_reason` are soft-deleted:
    they remain in storage but are excluded from reads.
    """

    columns: dict[str, JsonSchema]
    key: tuple[str, ...] = ()
    format: str = "parquet"
    required: bool = False
    order: str | None = None
    overlay: str | None = None


def to_ddl(columns: dict[str, JsonSchema]) -> str:
    return ", ".join(
        f"`{name}` {to_spark_type(schema)}" for name, schema in columns.items()
    )


def conform_to_schema(df: DataFrame, columns: dict[str, JsonSchema]) -> DataFrame:
    """Select exactly the given columns and cast them to their declared types, filling missing columns with null."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in columns
    }
    return df.selectExpr(
        *[
            f"cast({exprs[name]} AS {to_spark_type(columns[name])}) AS `{name}`"
            for name in columns
        ]
    )


def _string_columns(names: str) -> dict[str, JsonSchema]:
    return dict.fromkeys(names.split(), TEXT)


LOCATION_SCHEMA = {
    **_string_columns("loc_address loc_city loc_region loc_postal loc_country"),
    "loc_lat": "double",
    "loc_lng": "double",
}
LEDGER_SCHEMA = {
    **_string_columns("transaction_id account_id"),
    "amount": MONEY,
    "currency": TEXT,
    "date": "date",
    "authorized_date": "date",
    **_string_columns("name merchant_name"),
    "category": [TEXT],
    "category_id": TEXT,
    "pending": "int",
    **_string_columns(
        "payment_channel personal_finance_category bank_merchant_id merchant_entity_id"
    ),
    **LOCATION_SCHEMA,
}
BALANCES_SCHEMA = {"current_balance": MONEY, "available_balance": MONEY}
ACCOUNTS_SCHEMA = {
    **_string_columns(
        "account_id item_id institution_name name official_name mask type subtype"
    ),
    **BALANCES_SCHEMA,
}
BANK_DETAILS_SCHEMA = {
    **_string_columns("plaid_merchant_id logo_url plaid_postal plaid_country"),
    "plaid_lat": "double",
    "plaid_lng": "double",
}
MERCHANTS_SCHEMA = {
    "id": "bigint",
    **_string_columns(
        "name normalized_name category subcategory address city state zip phone website source"
    ),
    "confidence": "double",
    "created_at": TIME,
    "updated_at": TIME,
    **_string_columns("merchant_entity_id plaid_city plaid_region geo_source"),
    **BANK_DETAILS_SCHEMA,
}
LINKS_SCHEMA = {
    "id": "bigint",
    "transaction_id": TEXT,
    "merchant_id": "bigint",
    **_string_columns("raw_name match_method"),
    "confidence": "double",
    "is_primary": "int",
    "created_at": TIME,
    "reviewed_at": TIME,
    "stale_reason": TEXT,
    "superseded_by": "bigint",
}
RUNS_SCHEMA = {
    "id": "bigint",
    "started_at": TIME,
    "completed_at": TIME,
    "transactions_processed": "int",
    "merchants_found": "int",
    "merchants_created": "int",
    **_string_columns("status error"),
}

BANK_PAGES_SCHEMA = {
    "page_id": "bigint",
    **_string_columns("item_id endpoint"),
    "fetched_at": TIME,
    **_string_columns("request_cursor body"),
}
BANK_ALERTS_SCHEMA = {
    "alert_id": "bigint",
    **_string_columns("item_id mask"),
    "amount": MONEY,
    "date": "date",
    "merchant_text": TEXT,
    "received_at": TIME,
}
ANSWER_SCHEMA = {"answer_id": "bigint", "query_text": TEXT, "fetched_at": TIME}
PLACE_SCHEMA = {
    **_string_columns("display_name formatted_address"),
    "types": [TEXT],
    "rating": "double",
    **_string_columns("price_level website summary"),
    "hours": [TEXT],
    "location": {"latitude": "double", "longitude": "double"},
}
MAIL_BATCHES_SCHEMA = {
    "batch_id": "bigint",
    "item_id": TEXT,
    "fetched_at": TIME,
    "payload": TEXT,
}
JOURNAL_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": TEXT,
    "written_at": TIME,
    "line": TEXT,
}
MODEL_REPLIES_SCHEMA = {
    "reply_id": "bigint",
    **_string_columns("transaction_id model"),
    "received_at": TIME,
    **_string_columns("error answer"),
}
RULES_SCHEMA = {"rule_id": "bigint", **_string_columns("rule_set term maps_to detail")}

LINE_METADATA_SCHEMA = {"line_id": "bigint", "written_at": TIME}
REVIEW_QUEUE_SCHEMA = {
    **_string_columns("transaction_id raw_name"),
    "amount": MONEY,
    "date": "date",
    "personal_finance_category": TEXT,
}
VENUE_ITEM_SCHEMA = {
    **_string_columns(
        "item_id name normalized_name venue_name domain category address city summary source"
    ),
    "merchant_id": "bigint",
    "types": [TEXT],
    "rating": "double",
    "price_level": "int",
    "visit_count": "bigint",
    "first_visit": "date",
    "last_visit": "date",
    "avg_amount": "double",
    "enriched": "boolean",
    "enriched_at": "date",
    "signal_count": "bigint",
    "visit_dates": ["date"],
    "metadata": {
        "cuisine": [TEXT],
        "price_level": "int",
        "neighborhood": TEXT,
        "rating": "double",
    },
}
SIGNAL_SCHEMA = {
    **_string_columns("domain source name normalized_name"),
    "strength": "double",
    "first_seen": "date",
    "last_seen": "date",
    "visit_count": "bigint",
    "created_at": "date",
}
DECISION_SCHEMA = {
    "decision_id": "bigint",
    **_string_columns("transaction_id verdict"),
    "merchant_id": "bigint",
}
ASSESSMENT_SCHEMA = {
    "reply_id": "bigint",
    **_string_columns("transaction_id name category"),
    "confidence": "double",
}
CALENDAR_EVENT_SCHEMA = {
    **_string_columns("item_id kind title"),
    "start_date": "date",
    "end_date": "date",
}

CHANGE_SCHEMA = {
    "page_id": "bigint",
    "list_name": TEXT,
    "position": "int",
    "item_id": TEXT,
    "fetched_at": TIME,
}
BANK_EXTRAS_SCHEMA = {
    **_string_columns("website logo_url"),
    "counterparties": [_string_columns("name type")],
}
LEDGER_VERSIONS_SCHEMA = {
    "transaction_id": TEXT,
    "version": "int",
    "change": TEXT,
    "changed_columns": [TEXT],
    "page_id": "bigint",
    "valid_from": TIME,
    "valid_to": TIME,
    "is_current": "boolean",
    **LEDGER_SCHEMA,
}
SYNC_PROGRESS_SCHEMA = {
    "item_id": TEXT,
    "page_id": "bigint",
    "next_cursor": TEXT,
    "fetched_at": TIME,
}
QUARANTINE_SCHEMA = {
    "origin": TEXT,
    "record_id": "bigint",
    **_string_columns("part reason content"),
}
NAME_CHANGES_SCHEMA = {
    **_string_columns("transaction_id old_name name merchant_name"),
    "changed_at": TIME,
}
APPLIED_DECISIONS_SCHEMA = {
    **DECISION_SCHEMA,
    "was_linked": "boolean",
    "outcome": TEXT,
    "primary_merchant_id": "bigint",
    "applied_at": TIME,
}
RECEIPT_CHANGES_SCHEMA = {
    **_string_columns("message_id old_transaction_id transaction_id outcome"),
    "changed_at": TIME,
}
MAIL_MESSAGES_SCHEMA = {
    "message_id": TEXT,
    "batch_id": "bigint",
    **_string_columns("item_id body"),
    "batch_count": "bigint",
}
RECEIPT_LINES_SCHEMA = {
    "id": "bigint",
    "message_id": TEXT,
    "line_no": "int",
    **_string_columns(
        "transaction_id receipt_number plu_upc product_name brand category department"
    ),
    "price": MONEY,
    "tax_code": TEXT,
    "quantity": "double",
    "unit_price": MONEY,
    "weight_lb": "double",
    "price_per_lb": MONEY,
    "is_bulk": "int",
    "is_organic": "int",
    "source_receipt_date": "date",
    "match_method": TEXT,
    "match_confidence": "double",
    "merchant_name": TEXT,
    "created_at": TIME,
}
ENRICHED_LEDGER_SCHEMA = {
    "transaction_id": TEXT,
    "amount": MONEY,
    "date": "date",
    "raw_name": TEXT,
    "merchant_id": "bigint",
    "match_method": TEXT,
    "confidence": "double",
    **_string_columns(
        "merchant_name merchant_category city state item_id institution_name"
    ),
}
MERCHANT_MASTER_SCHEMA = {
    **_string_columns("identity display_name"),
    "transaction_count": "bigint",
    **_string_columns("geo_source city state"),
}
SPENDING_SCHEMA = {"total_spent": MONEY_TOTAL, "transaction_count": "bigint"}
MERCHANT_SPENDING_SCHEMA = {
    "normalized_name": TEXT,
    **SPENDING_SCHEMA,
    "first_seen": "date",
    "last_seen": "date",
}
SPENDING_WINDOWS_SCHEMA = {
    "grain": TEXT,
    "window_start": "date",
    "category": TEXT,
    **SPENDING_SCHEMA,
}
TRANSACTION_STATES_SCHEMA = {
    **_string_columns("transaction_id state last_change"),
    "last_page_id": "bigint",
    "account_id": TEXT,
    "amount": MONEY,
    "date": "date",
}
APPLIED_ENTRIES_SCHEMA = {
    "page_id": "bigint",
    "transaction_id": TEXT,
    "entry_count": "bigint",
}
FEED_VERDICTS_SCHEMA = {
    **_string_columns("transaction_id method resolved_name"),
    "confidence": "double",
    "merchant_key": TEXT,
    "merchant_id": "bigint",
}
CATEGORY_PREDICTIONS_SCHEMA = {
    **_string_columns("transaction_id actual_category predicted_category"),
    "confidence": "double",
}
MERCHANT_PREDICTIONS_SCHEMA = {
    "transaction_id": TEXT,
    "predicted_merchant_id": "bigint",
    "confidence": "double",
}
CONFIRMATIONS_SCHEMA = {
    "alert_id": "bigint",
    **_string_columns("transaction_id item_id"),
    "amount": MONEY,
    "date": "date",
}
ALERT_EVENTS_SCHEMA = {**CONFIRMATIONS_SCHEMA, **_string_columns("mask kind")}

REPORT_TABLE = TableSpec(
    {**_string_columns("metric label"), "value": "double"}, format="json"
)

TABLES = {
    # The ledger, the merchant directory and the links between them.
    "ledger": TableSpec(LEDGER_SCHEMA, ("transaction_id",), order="date"),
    "ledger_versions": TableSpec(LEDGER_VERSIONS_SCHEMA, ("transaction_id", "version")),
    "account_balances": TableSpec(
        {"account_id": TEXT, **BALANCES_SCHEMA}, ("account_id",)
    ),
    "merchants": TableSpec(MERCHANTS_SCHEMA, ("id",)),
    "transaction_merchants": TableSpec(
        LINKS_SCHEMA, ("transaction_id", "merchant_id"), order="merchant_id"
    ),
    "enrichment_runs": TableSpec(RUNS_SCHEMA, ("id",)),
    # Read-only inputs landed by external clients.
    "accounts": TableSpec(
        ACCOUNTS_SCHEMA, ("account_id",), required=True, overlay="account_balances"
    ),
    "bank_pages": TableSpec(BANK_PAGES_SCHEMA, required=True),
    "bank_alerts": TableSpec(BANK_ALERTS_SCHEMA, required=True),
    "search_answers": TableSpec(
        {**ANSWER_SCHEMA, "hits": [_string_columns("title content url")]}
    ),
    "place_answers": TableSpec({**ANSWER_SCHEMA, "places": [PLACE_SCHEMA]}),
    "mail_batches": TableSpec(MAIL_BATCHES_SCHEMA, required=True),
    "journal_lines": TableSpec(JOURNAL_LINES_SCHEMA),
    "model_replies": TableSpec(MODEL_REPLIES_SCHEMA),
    "rule_entries": TableSpec(RULES_SCHEMA, required=True),
    # Journals; see `sources.journal`.
    "review_queue": TableSpec(
        {**LINE_METADATA_SCHEMA, **REVIEW_QUEUE_SCHEMA, "reason": TEXT}, format="json"
    ),
    "review_decisions": TableSpec(
        {**LINE_METADATA_SCHEMA, **DECISION_SCHEMA}, format="json"
    ),
    "llm_answers": TableSpec(
        {**LINE_METADATA_SCHEMA, **REVIEW_QUEUE_SCHEMA, "answer": TEXT}, format="json"
    ),
    "model_assessments": TableSpec(
        {**LINE_METADATA_SCHEMA, **ASSESSMENT_SCHEMA}, format="json"
    ),
    "venue_items": TableSpec(
        {**LINE_METADATA_SCHEMA, **VENUE_ITEM_SCHEMA}, format="json"
    ),
    "signals": TableSpec({**LINE_METADATA_SCHEMA, **SIGNAL_SCHEMA}, format="json"),
    "calendar": TableSpec(
        {**LINE_METADATA_SCHEMA, **CALENDAR_EVENT_SCHEMA}, format="json"
    ),
    # Ingestion state and audit tables.
    "change_log": TableSpec({**CHANGE_SCHEMA, **LEDGER_SCHEMA, **BANK_EXTRAS_SCHEMA}),
    "synced_pages": TableSpec({"page_id": "bigint"}, ("page_id",)),
    "sync_progress": TableSpec(SYNC_PROGRESS_SCHEMA, ("item_id",)),
    "versioned_entries": TableSpec(
        {**CHANGE_SCHEMA, "ordinal": "int", **LEDGER_SCHEMA}
    ),
    "versioned_pages": TableSpec({"page_id": "bigint"}, ("page_id",)),
    "watched_names": TableSpec(
        _string_columns("transaction_id name merchant_name"), ("transaction_id",)
    ),
    "quarantine": TableSpec(QUARANTINE_SCHEMA, ("origin", "record_id", "part")),
    "name_changes": TableSpec(NAME_CHANGES_SCHEMA),
    "receipt_changes": TableSpec(RECEIPT_CHANGES_SCHEMA),
    "applied_decisions": TableSpec(
        APPLIED_DECISIONS_SCHEMA, ("transaction_id", "decision_id")
    ),
    "state_entries": TableSpec(APPLIED_ENTRIES_SCHEMA, ("page_id", "transaction_id")),
    "verdict_entries": TableSpec(APPLIED_ENTRIES_SCHEMA, ("page_id", "transaction_id")),
    "masked_transactions": TableSpec(
        {**_string_columns("transaction_id name"), "amount": MONEY, "date": "date"}
    ),
    # Outputs consumed by external clients and downstream applications.
    "search_requests": TableSpec(
        {"request": TEXT, "transaction_count": "bigint"}, format="json"
    ),
    "llm_prompts": TableSpec(
        {
            **REVIEW_QUEUE_SCHEMA,
            "cleaned_name": TEXT,
            "category": [TEXT],
            "prompt": TEXT,
        },
        format="json",
    ),
    "rule_proposals": TableSpec(RULES_SCHEMA),
    "open_reviews": TableSpec(
        {**LINE_METADATA_SCHEMA, **REVIEW_QUEUE_SCHEMA, "reason": TEXT}, format="json"
    ),
    "kept_signals": TableSpec(
        {**LINE_METADATA_SCHEMA, "venue_key": TEXT, **SIGNAL_SCHEMA}, format="json"
    ),
    "passed_signals": TableSpec(
        {**LINE_METADATA_SCHEMA, "venue_key": TEXT, **SIGNAL_SCHEMA}, format="json"
    ),
    "calendar_spending": TableSpec(
        {
            "line_id": "bigint",
            **CALENDAR_EVENT_SCHEMA,
            **SPENDING_SCHEMA,
            "peak_date": "date",
        }
    ),
    "mail_messages": TableSpec(MAIL_MESSAGES_SCHEMA),
    "receipt_line_items": TableSpec(RECEIPT_LINES_SCHEMA, ("message_id", "line_no")),
    "enriched_ledger": TableSpec(ENRICHED_LEDGER_SCHEMA),
    "merchant_master": TableSpec(MERCHANT_MASTER_SCHEMA),
    "merchant_spending": TableSpec(MERCHANT_SPENDING_SCHEMA),
    "category_predictions": TableSpec(CATEGORY_PREDICTIONS_SCHEMA),
    "merchant_predictions": TableSpec(MERCHANT_PREDICTIONS_SCHEMA),
    "spending_windows": TableSpec(
        SPENDING_WINDOWS_SCHEMA, ("grain", "window_start", "category")
    ),
    "transaction_states": TableSpec(TRANSACTION_STATES_SCHEMA, ("transaction_id",)),
    "feed_verdicts": TableSpec(FEED_VERDICTS_SCHEMA, ("transaction_id",)),
    "alert_confirmations": TableSpec(
        CONFIRMATIONS_SCHEMA, ("alert_id", "transaction_id")
    ),
}


def get_table_spec(name: str) -> TableSpec:
    return REPORT_TABLE if name.startswith("reports/") else TABLES[name]
