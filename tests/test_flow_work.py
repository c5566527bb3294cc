"""Tests for the number of rows the daily flow scans. All rows and model responses are synthetic."""

from __future__ import annotations

from tallybrook.jobs.flows import sync_enrich_serve
from tests.scans import count_rows_read
from tests.support import line, link, merchant, make_search_answer, stored, transaction


def test_daily_flow_finds_stale_links_and_next_ids_in_one_scan_per_stage(
    spark, tables, output
):
    linked_txn_ids = [f"t{i}" for i in range(5000)]
    descriptors = {"vetoed": "Corner Deli", "searched": "Harbor Wok", "asked": "XQ 17"}
    rejected_link = link("vetoed", 1, id=9000, stale_reason="rejected")
    edge_case_links = [
        rejected_link,
        rejected_link,
        link(None, 70),
        link("t0", None),
        link(None, None, stale_reason="orphaned"),
    ]
    source = tables(
        ledger=[
            *map(transaction, linked_txn_ids),
            *map(transaction, descriptors, descriptors.values()),
        ],
        merchants=[merchant(1, "Corner Deli")],
        transaction_merchants=[link(txn_id, 1) for txn_id in linked_txn_ids]
        + edge_case_links,
        search_answers=[make_search_answer("Harbor Wok", "Harbor Wok")],
        journal_lines=[
            line(
                "llm_answers",
                {
                    "transaction_id": "asked",
                    "raw_name": "XQ 17",
                    "answer": "Quay Books",
                },
            )
        ],
    )
    rows_read = count_rows_read(spark, lambda: sync_enrich_serve(spark, source, output))
    links = stored(
        spark, output, "transaction_merchants", "transaction_id", "id", "merchant_id"
    )
    new_links = {
        txn_id: (link_id, merchant_id)
        for txn_id, link_id, merchant_id in links
        if txn_id in descriptors
    }
    assert sorted(new_links) == ["asked", "searched"]
    assert 9000 < new_links["searched"][0] < new_links["asked"][0]
    assert 70 < new_links["searched"][1] < new_links["asked"][1]
    assert rows_read < 11 * len(linked_txn_ids)
