"""Edge-case versions of the sample tables, with nulls in nullable columns, duplicates, key skew and unusual rows.

All rows here, including the corrupted pages, emails and LLM responses, are synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    account,
    make_arrow_table,
    history,
    line,
    link,
    make_mail_batch,
    merchant,
    page,
    make_place_answer,
    record,
    rule,
    make_search_answer,
    transaction,
)

# Starting id for hand-written rows.
ID_OFFSET = 1_000_000

NON_NULL_COLUMNS = {
    "ledger": "transaction_id account_id pending",
    "accounts": "account_id item_id",
    "merchants": "id name normalized_name",
    "transaction_merchants": "id merchant_id raw_name transaction_id",
    "enrichment_runs": "id",
    "bank_pages": "page_id item_id endpoint fetched_at",
    "bank_alerts": "alert_id received_at",
    "search_answers": "answer_id query_text fetched_at",
    "place_answers": "answer_id query_text fetched_at",
    "mail_batches": "batch_id item_id fetched_at",
    "journal_lines": "line_id file_name line written_at",
    "rule_entries": "rule_id rule_set term",
}
TABLES_ALLOWING_DUPLICATES = (
    "bank_pages",
    "bank_alerts",
    "search_answers",
    "place_answers",
    "mail_batches",
)
SKEWED_COLUMNS = {
    "ledger": ["account_id", "name", "merchant_entity_id"],
    "bank_alerts": ["item_id", "amount"],
}

NAMES = [
    "",
    " ",
    "\u00a0",
    "*",
    " * ",
    "AB",
    "A",
    "***ABCDEFG",
    "**** BURGERS",
    "AB ******",
    "ABC ******",
    "TST*",
    "TST*X",
    "tst*abm-Corner",
    "ABM-TST*Corner",
    "DD\t *DASHWICK\u00a0Noodles**",
    "QMT\u2003 12",
    "ЛАВКА ЛЕС",
    "Café  Été\n",
    "SQ-12345 O'NEIL'S (415)555-0100 CA",
    "PIZZA CA 94105",
    "POS  42 ",
    "sq*7-eleven 94105",
    "🧾🧾🧾*",
    "ZNTV ******",
    "XJQ1 BAR",
    "AXJQ BAR",
    "barivreburyx xjq",
    "É XJQÉ",
    "ONE TWO LOOP",
    "C$\\ SHOP",
    "TWO WORDS-Deli",
    "MEMO " * 60,
]
BANK_NAMES = [
    None,
    "",
    " ",
    "None",
    " None ",
    "AB",
    " A ",
    "ABC*Shop",
    "Corner Deli",
    "Лавка",
    "****",
]
RECEIPT = (
    "Corner Deli Receipt #12 Date: 2026-09-02 Terminal: 07\tBATH AND BODY 040000000017 ORG 12 SOAP 99 $4.00 T "
    "2 @ $2.00 CHEESE 77 CRV $0.10 E OPEN RING $1.00 E 5120\u00a0BULK PEARS $3.00  E 1.50 lb @ $2.00/lb Tare 0.02 lb "
    "31 $2.00 OFF $1.91 T 55 NO PRICE SUBTOTAL $10.01 TOTAL $10.01 {see flyer"
)
BODIES = ["", "null", "[{}]", "{} x", "{}{}", "{'added': []}", " {} "]
VENUES = [" É\t", "é", " ", 5]
ADDRESSES = [
    *(
        "",
        ",",
        "Monaco, MONACO",
        "London, UK",
        "1 A St, Ely, UK",
        "1 A St, , ELY CB7  5DZ, United Kingdom",
    ),
    *(
        "5th, CA 94105, O'Fallon ,\u00a0IL\t62269-1234",
        "Berkeley, CA, US",
        "A, CB7 5DZ, UK",
        "Paris, France,",
    ),
]
ANSWERS = [
    "\" 'x' \"",
    "'\"Quoted\"'",
    "\n Corner Deli \r\nSure.",
    "unknown",
    '"UNKNOWN"',
    "x",
    "?!",
    "Café\tÉté",
    7,
    None,
]

EDGE_CASE_ROWS = {
    "ledger": [
        *(
            transaction(f"n{i}", name, date=f"2026-09-{i % 9 + 1:02d}")
            for i, name in enumerate(NAMES)
        ),
        *(
            transaction(f"b{i}", [None, "", "Kiosk"][i % 3], merchant_name=name)
            for i, name in enumerate(BANK_NAMES)
        ),
        *(
            transaction(
                f"m{i}", "Gym", date=f"2026-0{i}-0{i}", payment_channel="in store"
            )
            for i in range(1, 6)
        ),
        transaction(
            "g1",
            "Deli",
            date="2026-01-01",
            payment_channel="in store",
            loc_city="Ely",
            loc_region="NV",
        ),
        transaction(
            "g2", "deli!", date="2026-01-01", loc_city="Francisco", loc_region=""
        ),
        transaction(
            "g3",
            "Deli",
            date=None,
            amount="9999999999999999.99",
            account_id="closed",
            merchant_entity_id="",
        ),
    ],
    "accounts": [
        account(mask="1111"),
        account("a2", mask="1111"),
        account("a3"),
        account("a4", "idle"),
    ],
    "merchants": [
        merchant(
            ID_OFFSET, "Corner Deli", category="cafe", source="parsed", city="94105"
        ),
        merchant(
            ID_OFFSET + 1,
            " TST*Joe's Gym SF ",
            normalized_name="joes gym",
            source="parsed",
            city="Ely",
            state="CA",
        ),
        merchant(
            ID_OFFSET + 2,
            "Лавка",
            normalized_name="",
            category="bar",
            source="llm",
            city="",
        ),
    ],
    "transaction_merchants": [
        *(
            link(f"m{i}", ID_OFFSET + 1, created_at="2030-01-01", confidence=0.4)
            for i in range(1, 6)
        ),
        *(
            link("g2", ID_OFFSET),
            link("g2", ID_OFFSET + 2, confidence=None),
            link("g3", ID_OFFSET, is_primary=0, confidence=1.5),
        ),
        *(link("gone", ID_OFFSET, created_at="2001-01-01"), link("g1", ID_OFFSET + 9)),
    ],
    "enrichment_runs": [{"started_at": "2030-01-01", "status": "completed"}] * 2,
    "bank_pages": [
        page(
            ID_OFFSET,
            {
                "removed": [{"transaction_id": "s1"}],
                "modified": [record("s1")],
                "added": [record("s1"), record("s2")],
            },
        ),
        page(
            ID_OFFSET + 1,
            {
                "added": [
                    record("s1", amount="12.5", date="2026-02-30", pending="true"),
                    7,
                    None,
                ],
                "next_cursor": "c",
            },
        ),
        page(
            ID_OFFSET + 2,
            {
                "added": [
                    record("s3", location="here", category="x", iso_currency_code=None)
                ]
            },
            request_cursor="c",
        ),
        page(
            ID_OFFSET + 3,
            {
                "added": "none",
                "modified": [
                    record("", date="2026-1-2"),
                    record("s4", account_id="a4"),
                ],
            },
        ),
        page(ID_OFFSET + 4, {"error": None, "added": [record("s5")]}),
        page(
            ID_OFFSET + 5,
            {
                "added": [record("s6", amount=True, category=[], name="")],
                "removed": [record("n1")],
            },
        ),
        *(page(ID_OFFSET + 10 + i, body) for i, body in enumerate(BODIES)),
        page(
            3 * ID_OFFSET,
            {"added": [record("s7", amount=10.01, date="2026-09-04", pending=True)]},
            request_cursor="lost",
        ),
        history(
            ID_OFFSET + 20,
            record("h1", name="** Deli", merchant_name="Corner Deli"),
            record("h1", name="New Place"),
        ),
        history(
            ID_OFFSET + 21,
            record("h1", name="Later"),
            record("h2", date="2024-10-21"),
            record("h3", date="2024-10-22"),
        ),
        history(
            ID_OFFSET + 22,
            record("n3", name="*" * 14),
            record("n7", name="Found", location={"city": "", "lat": 1}),
        ),
        page(
            ID_OFFSET + 30,
            {
                "error": 1,
                "accounts": [
                    {"account_id": "a1", "balances": {"current": "5", "available": 5}}
                ],
            },
            "balance",
        ),
        page(ID_OFFSET + 31, {"added": [record("s8")]}, "other"),
    ],
    "bank_alerts": [
        {
            "item_id": item_id,
            "mask": mask,
            "amount": amount,
            "date": day,
            "received_at": "2026-10-01",
        }
        for item_id, mask in (
            ("i1", None),
            ("i1", "1111"),
            ("i1", "2222"),
            ("idle", None),
        )
        for amount, day in (
            ("10.01", "2026-09-01"),
            ("10.02", "2026-09-01"),
            ("-10.00", "2027-01-01"),
        )
    ],
    "search_answers": [
        *(
            make_search_answer("Kiosk", "Yelp kiosk", None, "The KIOSK!"),
            make_search_answer("ЛАВКА ЛЕС", None),
        ),
        *(
            make_search_answer("Corner", "Corner"),
            make_search_answer("corner!"),
            make_search_answer("café été", *"abcde", "caf t"),
        ),
    ],
    "place_answers": [
        make_place_answer(
            "addresses",
            None,
            *({"formatted_address": address} for address in ADDRESSES),
        ),
        make_place_answer(
            "Corner Deli",
            {
                "formatted_address": "",
                "website": "",
                "types": [None, "food", "bar", "food"],
            },
        ),
        *(
            make_place_answer("Joe's Gym Ely"),
            make_place_answer("joes gym", {"formatted_address": "Ely, NV, USA"}),
        ),
        make_place_answer("?", {"display_name": "", "price_level": "PRICE_LEVEL_FREE"}),
    ],
    "mail_batches": [
        make_mail_batch(
            ID_OFFSET,
            r1=RECEIPT,
            r2=RECEIPT.replace("2026-09-02", "2026-02-30"),
            r3="Terminal: 1 12 X $1.00 TSUBTOTAL",
        ),
        make_mail_batch(
            ID_OFFSET + 1,
            r1="a later copy",
            r4="Shop Receipt #x Terminal: 1 12 CUT OFF $1.00 T",
            r5="",
        ),
        *(
            make_mail_batch(ID_OFFSET + 2 + i) | {"payload": text}
            for i, text in enumerate(["", "{", '{"result": 5}', "{} {}"])
        ),
    ],
    "journal_lines": [
        *(
            line("llm_answers", {"transaction_id": f"n{i % 4}", "answer": text})
            for i, text in enumerate(ANSWERS * 2)
        ),
        line("llm_answers", {"transaction_id": "g2", "answer": "corner deli"}),
        *(
            line("review_queue", entry)
            for entry in ({"transaction_id": "m1"}, {"transaction_id": 5}, "{} x") * 2
        ),
        *(
            line("signals", {"name": name, "created_at": "2026-10-21", "strength": "1"})
            for name in VENUES
        ),
        line(
            "signals",
            {
                "name": "corner deli",
                "created_at": "2026-10-21",
                "visit_count": 1.5,
                "strength": 1,
            },
        ),
        line("signals", {"name": "Late", "created_at": "2026-10-21T10:00"}),
        line("venue_items", {"name": 3, "venue_name": " ЛАВКА "}),
        *(
            line(
                "calendar",
                {"item_id": "i1", "kind": "trip", "start_date": start, "end_date": end},
            )
            for start, end in (
                ("0001-01-01", "9999-12-31"),
                ("2026-09-02", "2026-09-01"),
                ("2026-01-01", "2026-01-01"),
            )
        ),
    ],
    "rule_entries": [
        *(
            rule("expand_prefix", "ONE ", "two "),
            rule("expand_prefix", "TWO TWO", "$1\\"),
            rule("strip_prefix", "C$\\"),
        ),
        *(
            rule("processor", "Two Words"),
            rule("department", "BODY"),
            rule("name_mapping", "Kiosk", ""),
        ),
        *(
            rule("locale", "xjq1", "Short", None),
            rule("product", "040000000017", None, "soap"),
        ),
    ],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    rng = random.Random(7)
    for table_name, non_null_columns in NON_NULL_COLUMNS.items():
        rows = pq.read_table(sample_dir / f"{table_name}.parquet").to_pylist()
        for column in SKEWED_COLUMNS.get(table_name, ()):
            hot_key = next(row[column] for row in rows if row[column])
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_key
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns.split() and rng.random() < 0.03
                }
            )
        table = pa.concat_tables(
            [
                make_arrow_table(table_name, rows),
                make_arrow_table(
                    table_name, EDGE_CASE_ROWS[table_name], first_id=ID_OFFSET
                ),
            ]
        )
        row_indices = list(range(len(table)))
        if table_name in TABLES_ALLOWING_DUPLICATES:
            row_indices += row_indices[::4] + row_indices[-1:] * (len(row_indices) // 2)
        rng.shuffle(row_indices)
        pq.write_table(table.take(row_indices), output_dir / f"{table_name}.parquet")
    return str(output_dir)
