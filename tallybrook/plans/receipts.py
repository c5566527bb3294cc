"""Parse single-line grocery receipts into headers and line items, and match them to ledger transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    explode,
    expr,
    get,
    isnotnull,
    last,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tallybrook.functions.money import explode_nearby_amounts
from tallybrook.functions.strict_json import parse_iso_date_sql
from tallybrook.functions.text import extract_or_null, name_key, normalize_whitespace
from tallybrook.operators.bloom import might_contain_key
from tallybrook.operators.joins import semi_join, lookup
from tallybrook.plans.ledger import with_connection
from tallybrook.plans.prefixes import with_department_header
from tallybrook.session import stage
from tallybrook.sources.rules import dictionary
from tallybrook.sources.schemas import MONEY, RECEIPT_LINES_SCHEMA

# Patterns for whitespace-normalized receipt text. Each segment ends with a price, a tax code and an
# optional quantity or weight. The product starts at the segment's last numeric code that is followed by text.
RECEIPT_MARKER = " Receipt #"
ITEM_SECTION_PATTERN = r"(?s)Terminal: \d+(.*?)SUBTOTAL"
_NUMBER_PATTERN = r"(\d+(?:\.\d+)?)"
_PRICE_PATTERN = r"(\d+\.\d\d)"
PRICE_SUFFIX_PATTERN = rf" \${_PRICE_PATTERN} ([TE])(?: {_NUMBER_PATTERN} @ \${_NUMBER_PATTERN}| {_NUMBER_PATTERN} lb @ \${_NUMBER_PATTERN}/lb)?(?= |\z)"
PRICE_SUFFIX_FIELDS = {
    "price": MONEY,
    "tax_code": "string",
    "quantity": "double",
    "unit_price": MONEY,
    "weight_lb": "double",
    "price_per_lb": MONEY,
}
PRODUCT_PATTERN = r"\A(.*) (\d{2,}) (.+)"
ORGANIC_PATTERN = "(?:^| )ORG(?:ANIC)?(?: |$)"

# Lines containing these keywords are fees, deposits or discounts, not products.
NON_PRODUCTS = ("BAG CREDIT", "SF BAG", "CRV", "COUPON", "GREENBACKS", "Price Override")
# Shorter codes are store-specific and cannot be looked up in a product catalogue.
BARCODE_DIGITS = 10

PAYMENT_WINDOW_DAYS = 3
NEAR_MATCH_CONFIDENCE = 0.8


def _after(marker: str) -> str:
    """Return SQL for the text of `body` after the first `marker`, or null if the marker is absent."""
    return f"substr(body, nullif(instr(body, '{marker}'), 0) + {len(marker)})"


def receipt_date() -> Column:
    return expr(parse_iso_date_sql(f"left({_after('Date: ')}, 10)"))


def has_item_section() -> Column:
    return coalesce(col("body").rlike(ITEM_SECTION_PATTERN), lit(False))


def parse_receipt_headers(messages: DataFrame) -> DataFrame:
    """Filter messages to receipts and extract the store name, receipt number, date and total."""
    return messages.filter(col("body").contains(RECEIPT_MARKER)).select(
        "message_id",
        "item_id",
        substring_index("body", RECEIPT_MARKER, 1).alias("store_name"),
        extract_or_null(expr(_after(RECEIPT_MARKER)), r"\A(\d+)").alias(
            "receipt_number"
        ),
        receipt_date().alias("receipt_date"),
        extract_or_null(expr(_after(" TOTAL $")), rf"\A{_PRICE_PATTERN}")
        .try_cast(MONEY)
        .alias("total"),
    )


def parse_product_lines(
    messages: DataFrame, rules: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return one row per product on each receipt, including the message's `passthrough_columns`.

    Department headers are forward-filled. Each window partition covers one receipt, i.e. a single input row.
    """
    # A single regex pass rewrites the section as one line per segment, with its text and price fields tab-delimited.
    section = concat(
        lit(" "), normalize_whitespace(regexp_extract("body", ITEM_SECTION_PATTERN, 1))
    )
    replacement = "".join(
        f"\t${group}" for group in range(1, len(PRICE_SUFFIX_FIELDS) + 1)
    )
    segments = split(
        regexp_replace(section, PRICE_SUFFIX_PATTERN, replacement + "\n"), "\n"
    )
    field_exprs = (
        f"try_cast(nullif(get(fields, {position}), '') AS {data_type}) AS {name}"
        for position, (name, data_type) in enumerate(PRICE_SUFFIX_FIELDS.items(), 1)
    )
    fill_window = (
        Window.partitionBy("message_id")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parsed_segments = (
        messages.select(
            "message_id",
            *passthrough_columns,
            posexplode(segments).alias("index", "stretch"),
        )
        .withColumn("fields", split("stretch", "\t"))
        .withColumn(
            "product",
            split(
                regexp_replace(get("fields", 0), PRODUCT_PATTERN, "$1\t$2\t$3"), "\t"
            ),
        )
    )
    return (
        with_department_header(
            parsed_segments, rules, when(size("product") > 1, get("product", 0))
        )
        .withColumn("department", last("header", ignorenulls=True).over(fill_window))
        .filter(
            expr("size(fields) > 1 AND size(product) > 1")
            & ~get("fields", 0).rlike("|".join(NON_PRODUCTS))
        )
        .selectExpr(
            "message_id",
            "index + 1 AS line_no",
            "get(product, 1) AS plu_upc",
            "get(product, 2) AS product_name",
            "department",
            *field_exprs,
            *passthrough_columns,
        )
    )


def with_product_attributes(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the catalogue's `brand` and `category` (defaulting to the department), plus `is_bulk` and `is_organic`."""
    catalogue = dictionary(rules, "product").filter(length("term") >= BARCODE_DIGITS)
    enriched = lookup(
        lines,
        catalogue.selectExpr(
            "term AS plu_upc", "maps_to AS brand", "detail AS category"
        ),
        "plu_upc",
    )
    return enriched.withColumns(
        {
            "category": coalesce("category", "department"),
            "is_bulk": isnotnull("weight_lb").cast("int"),
            "is_organic": col("product_name").rlike(ORGANIC_PATTERN).cast("int"),
        }
    )


def build_line_items(
    messages: DataFrame, receipts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build line items for the `receipts` from `with_payment`, in the table schema minus `id` and `created_at`."""
    return (
        with_product_attributes(
            parse_product_lines(messages, rules).join(receipts, "message_id"), rules
        )
        .withColumnsRenamed(
            {"store_name": "merchant_name", "receipt_date": "source_receipt_date"}
        )
        .select(
            *(name for name in RECEIPT_LINES_SCHEMA if name not in ("id", "created_at"))
        )
    )


def _candidate_charges(
    receipt_amounts: DataFrame, ledger: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return charges matching `receipt_amounts` by connection and amount, using a Bloom filter to limit the shuffle."""
    amounts = stage(receipt_amounts.select("item_id", "amount").distinct())
    key = struct("account_id", "amount").alias("charge")
    charge_keys = lookup(
        amounts, accounts.select("item_id", "account_id"), "item_id", "inner"
    ).select(key)
    prefiltered = ledger.select("*", key).filter(
        might_contain_key(charge_keys, "charge")
    )
    charges = semi_join(
        with_connection(prefiltered, accounts), amounts, ["item_id", "amount"]
    )
    return stage(
        charges.select("transaction_id", "item_id", "amount", "date", "merchant_name")
    )


def with_payment(
    receipts: DataFrame,
    ledger: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    merchants: DataFrame,
    extra_condition: str = "true",
) -> DataFrame:
    """Add the `transaction_id` and match quality of the closest charge by the same store on the owner's accounts.

    Amount and date tolerances are exploded into equi-join keys, and charges with the same key are deduplicated to
    the lowest id, so a receipt joins to at most 21 rows regardless of the owner's transaction volume.
    `extra_condition` is an additional SQL predicate on the receipt and the charge's `date`.
    """
    receipt_amounts = receipts.select(
        "*",
        name_key("store_name").alias("store_key"),
        explode_nearby_amounts("total").alias("amount"),
    )
    charges = _candidate_charges(receipt_amounts, ledger, accounts)
    candidate_links = links.select("transaction_id", "merchant_id").filter(
        might_contain_key(charges, "transaction_id")
    )
    linked_charges = charges.join(candidate_links, "transaction_id", "left")
    named_charges = lookup(
        linked_charges,
        merchants.selectExpr("id AS merchant_id", "normalized_name"),
        "merchant_id",
    )
    bank_name_key = when(isnotnull("merchant_name"), name_key("merchant_name"))
    join_keys = ["item_id", "store_key", "amount", "date"]
    payments = (
        named_charges.withColumn(
            "store_key", explode(array(bank_name_key, "normalized_name"))
        )
        .groupBy(*join_keys)
        .agg(F.min("transaction_id").alias("transaction_id"))
    )
    receipt_days = receipt_amounts.selectExpr(
        "*", f"explode(sequence(-{PAYMENT_WINDOW_DAYS}, {PAYMENT_WINDOW_DAYS})) AS gap"
    )
    best_matches = (
        lookup(
            receipt_days.withColumn("date", date_add("receipt_date", "gap")),
            payments,
            join_keys,
            "inner",
        )
        .filter(extra_condition)
        .groupBy("message_id")
        .agg(
            expr(
                "min(struct(abs(gap) AS days, abs(amount - total) AS cents, transaction_id)) AS payment"
            )
        )
    )
    is_exact = "payment.days = 0 AND payment.cents = 0"
    return receipts.join(best_matches, "message_id", "left").selectExpr(
        "* EXCEPT (payment)",
        "payment.transaction_id",
        f"CASE {is_exact} WHEN true THEN 'exact' WHEN false THEN 'near' END AS match_method",
        f"CASE {is_exact} WHEN true THEN 1D WHEN false THEN {NEAR_MATCH_CONFIDENCE}D END AS match_confidence",
    )
