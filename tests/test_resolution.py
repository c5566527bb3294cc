"""Tests for the output of the merchant resolution jobs. LLM responses and malformed lines are synthetic."""

from __future__ import annotations

import json
import shlex
import sys
from itertools import count
from pathlib import Path

import pytest

from tallybrook.jobs import enrich, flows, resolve
from tallybrook.jobs.review import append_review_queue
from tallybrook.jobs.rules import install_starter_rules
from tallybrook.jobs.runs import EnrichmentRun
from tallybrook.plans.language_model import command_model
from tallybrook.sources import journal
from tallybrook.sources.store import Store
from tests.support import (
    account,
    read_report_metrics,
    make_df,
    history,
    line,
    link,
    merchant,
    page,
    record,
    rule,
    make_search_answer,
    stopped_before_commit,
    stored,
    transaction,
    values,
)

SPECIAL_CHARS_NAME = 'Zé "Q"\n100%s ЛЕС'
FOOD = {"personal_finance_category": "FOOD_AND_DRINK"}


@pytest.fixture
def source(tables) -> str:
    return tables(
        ledger=[
            transaction("linked", "Corner Deli", merchant_name="Corner Deli"),
            transaction("exact", "CORNER DELI!"),
            transaction("fuzzy", "TST*CORNER DELL"),
            transaction(
                "search1",
                "TST*Harbor Wok",
                date="2026-09-09",
                merchant_name=" Wok Co ",
                **FOOD,
            ),
            transaction("search2", "HARBOR WOK", merchant_name="WOK CO"),
            transaction(
                "open",
                SPECIAL_CHARS_NAME,
                amount="7.5",
                category=["Shops", None, "Gifts"],
                **FOOD,
            ),
            transaction("open2", "Harbor Woks", amount=None, date=None),
            transaction("masked", "******"),
        ],
        accounts=[account()],
        merchants=[merchant(7, "Corner Deli")],
        transaction_merchants=[link("linked", 7, confidence=0.4)],
        enrichment_runs=[{"id": 3, "status": "completed"}],
        search_answers=[
            make_search_answer("harbor wok", "Harbor Wok menu"),
            make_search_answer("harbor woks"),
        ],
        rule_entries=[
            rule("strip_prefix", "TST*"),
            rule("category", "FOOD_AND_DRINK", "restaurant"),
        ],
    )


def read_validated_links(spark, location: str) -> list[tuple]:
    """Return sorted (transaction_id, merchant key, match method) tuples, asserting that IDs and keys are unique."""
    merchants = stored(spark, location, "merchants", "id", "normalized_name")
    links = stored(
        spark,
        location,
        "transaction_merchants",
        "transaction_id",
        "merchant_id",
        "match_method",
        "id",
    )
    assert len(dict(merchants)) == len({key for _, key in merchants}) == len(merchants)
    assert len({row[-1] for row in links}) == len(links)
    return sorted(
        (txn_id, dict(merchants)[merchant_id], method)
        for txn_id, merchant_id, method, _ in links
    )


def test_seed_merchants_is_idempotent(spark, source, output):
    resolve.seed_merchants(spark, source, output)
    assert read_report_metrics(spark, output, "seed_merchants") == {
        "merchants_created": 1,
        "links_created": 2,
        "unlinked": 5,
    }
    resolve.seed_merchants(spark, source, output)
    assert read_report_metrics(spark, output, "seed_merchants") == {
        "merchants_created": 0,
        "links_created": 0,
        "unlinked": 5,
    }
    assert stored(spark, output, "merchants", "name", "category", "source")[1] == (
        "Wok Co",
        "restaurant",
        "plaid_merchant_name",
    )
    assert len(read_validated_links(spark, output)) == 3


def test_new_merchant_does_not_reuse_id_from_orphaned_link(
    spark, source, tables, output
):
    tables(
        transaction_merchants=[
            link("gone", merchant_id) for merchant_id in range(1, 500)
        ]
    )
    resolve.seed_merchants(spark, source, output)
    assert max(stored(spark, output, "merchants", "id")) >= 500


def test_rules_link_or_queue_each_transaction_once(spark, source, output):
    resolve.resolve_by_rules(spark, source, output)
    assert read_report_metrics(spark, output, "resolve_by_rules") == {
        **{"parsed": 4, "already_clean": 2, "unresolvable": 1},
        **{"resolved": 6, "unresolved": 1, "merchants_created": 4},
    }
    resolve.resolve_by_rules(spark, source, output)
    assert len(read_validated_links(spark, output)) == 7
    lines = [
        text
        for path in Path(output, "review_queue").rglob("*.json")
        for text in path.read_text().splitlines()
    ]
    assert [json.loads(text)["transaction_id"] for text in lines] == ["masked"]


def test_append_review_queue_skips_duplicates(spark, source, output):
    appended = values(
        append_review_queue(spark, source, output), "transaction_id", "reason"
    )
    assert appended == [("linked", "low_confidence"), ("masked", "rules_failed")]
    assert append_review_queue(spark, source, output).isEmpty()
    assert stored(spark, output, "review_queue", "transaction_id") == [
        "linked",
        "masked",
    ]


def test_enrichment_logs_runs_and_recovers_from_crash(spark, source, output):
    with stopped_before_commit("enrich_transactions"):
        enrich.enrich_transactions(spark, source, output)
    enrich.enrich_transactions(spark, source, output)
    assert read_validated_links(spark, output) == [
        ("exact", "corner deli", "exact"),
        ("fuzzy", "corner deli", "fuzzy"),
        ("linked", "corner deli", "exact"),
        ("open2", "harbor wok", "fuzzy"),
        ("search1", "harbor wok", "search"),
        ("search2", "harbor wok", "exact"),
    ]
    new_merchant = stored(
        spark, output, "merchants", "name", "category", "source", "confidence"
    )[1]
    assert new_merchant == ("Harbor Wok", "restaurant", "searxng", 0.8)
    runs = stored(
        spark,
        output,
        "enrichment_runs",
        "id",
        "status",
        "transactions_processed",
        "merchants_found",
        "merchants_created",
    )
    assert runs[1:] == [(4, "failed", None, None, None), (5, "completed", 7, 5, 1)]
    assert stored(spark, output, "llm_prompts", "transaction_id") == ["open"]
    assert not Path(output, "ledger").exists()


def test_unresolved_rows_go_to_review_when_llm_is_disabled(spark, source, output):
    enrich.enrich_transactions_snapshot(spark, source, output, dry_run=True)
    assert not Path(output).exists()
    enrich.enrich_transactions_snapshot(spark, source, output, use_model=False)
    assert (
        read_report_metrics(spark, output, "enrich_transactions_snapshot").items()
        >= {
            "search": 2,
            "merchants_created": 1,
        }.items()
    )
    assert stored(spark, output, "review_queue", "transaction_id") == ["open", "open2"]
    assert stored(spark, output, "llm_prompts", "transaction_id") == []


def test_search_requests_skip_previously_searched_names(spark, source):
    requests = values(
        enrich.search_requests(spark, source, city="Ely"),
        "request",
        "transaction_count",
    )
    assert requests == [(f"{SPECIAL_CHARS_NAME} restaurant Ely", 1)]


def test_prompts_round_trip_through_queue_file(spark, source):
    (raw_name, full_prompt), (_, sparse_prompt) = values(
        enrich.llm_prompt_queue(spark, source), "raw_name", "prompt"
    )[::-1]
    assert raw_name == SPECIAL_CHARS_NAME
    assert all(
        part in full_prompt
        for part in (
            SPECIAL_CHARS_NAME,
            "7.50",
            "Shops",
            "Gifts",
            "FOOD_AND_DRINK",
            "UNKNOWN",
        )
    )
    assert "Harbor Woks" in sparse_prompt


def test_llm_is_not_called_again_for_answered_transactions(spark, source, output):
    def stub_model(prompt: str) -> str | None:
        return '"Harbor Wok"' if "Woks" in prompt else None

    first_run_df = enrich.llm_identify_businesses(
        spark, source, output, model=stub_model, tasks=2
    )
    assert values(first_run_df, "transaction_id", "status", "business_name") == [
        ("open", "unanswered", None),
        ("open2", "identified", "Harbor Wok"),
    ]
    second_run_df = enrich.llm_identify_businesses(
        spark, source, output, model="echo UNKNOWN", tasks=2
    )
    assert values(second_run_df, "transaction_id", "status") == [
        ("open", "unknown"),
        ("open2", "identified"),
    ]
    applied_df = resolve.apply_llm_answers(spark, source, output)
    assert values(applied_df, "transaction_id", "status") == [
        ("open", "review"),
        ("open2", "linked"),
    ]


def test_committed_llm_answers_persist_after_failed_calls_and_crash(
    spark, tables, output, monkeypatch
):
    recorded = [
        {"transaction_id": "t0", "answer": "Recorded"},
        {"transaction_id": "t0", "answer": "C", "error": "cut"},
    ]
    source = tables(
        ledger=[transaction(f"t{n}", f"Shop {n}") for n in range(12)],
        model_replies=recorded,
    )
    original_publish = Store.publish
    commit_counter = count()

    def fail_on_third_publish(*args, **kwargs) -> None:
        if next(commit_counter) == 2:
            raise RuntimeError("simulated crash")
        original_publish(*args, **kwargs)

    def flaky_model(prompt: str) -> str:
        if "Shop 1" in prompt:
            raise ConnectionError("made-up outage")
        return "First"

    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patcher.setattr(Store, "publish", fail_on_third_publish)
        enrich.llm_identify_businesses(
            spark, source, output, model=flaky_model, prompts_per_commit=6
        )
    committed = dict(stored(spark, output, "llm_answers", "transaction_id", "answer"))
    assert set(committed.values()) == {"Recorded", "First"} and not committed.keys() & {
        "t1",
        "t10",
        "t11",
    }
    resumed_df = enrich.llm_identify_businesses(
        spark, source, output, model=lambda prompt: "Second"
    )
    assert (
        dict(values(resumed_df, "transaction_id", "answer"))
        == {f"t{n}": "Second" for n in range(12)} | committed
    )


def test_late_arriving_journal_lines_do_not_collide_with_appended_ids(
    spark, tables, output
):
    store = Store.for_job(
        spark, tables(journal_lines=[line("llm_answers", {})]), output
    )
    answer_df = journal.assign_line_metadata(
        store,
        "llm_answers",
        make_df(spark, transaction_id=["appended"]),
        "transaction_id",
    )
    store.publish("ask", append={"llm_answers": answer_df})
    tables(journal_lines=[line("llm_answers", {})] * 200)
    entries_df = journal.read_entries(store.reopened(), "llm_answers")
    assert values(
        entries_df, "count(DISTINCT line_id)", "max_by(transaction_id, line_id)"
    ) == [(201, "appended")]


def test_run_is_logged_when_row_count_overflows_int(spark, tables, output):
    store = Store.for_job(spark, tables(), output)
    counts_df = make_df(
        spark, transactions_processed=[3_000_000_000], merchants_found=[5]
    )
    store.publish(
        "enrich", upsert={"enrichment_runs": EnrichmentRun(store).completed(counts_df)}
    )
    assert stored(spark, output, "enrichment_runs", "status", *counts_df.columns) == [
        ("completed", None, 5)
    ]


def test_resolve_on_demand_only_affects_transactions_with_requested_names(
    spark, tables, output
):
    names_by_id = {
        "t1": "Corner Delis",
        "t2": "Harbor Wok",
        "t3": "Harbor Wok",
        "t4": "harbor wok",
        "t5": "Mystery",
    }
    source = tables(
        ledger=[transaction(*row) for row in names_by_id.items()],
        merchants=[merchant(1, "Corner Deli", city="Ely")],
        search_answers=[
            make_search_answer("Harbor Wok", "Harbor Wok"),
            make_search_answer("New Inn", "Other"),
        ],
        bank_alerts=[
            {"merchant_text": text}
            for text in (*["Harbor Wok"] * 2, "Corner Delis", "Mystery", "**", None)
        ],
    )
    dry_run_df = enrich.resolve_on_demand(
        spark, source, output, names="New Inn", dry_run=True
    )
    assert values(dry_run_df, "status", "confidence", "waiting_count") == [
        ("search", 0.6, 0)
    ]
    assert not Path(output).exists()
    assert values(
        enrich.resolve_on_demand(spark, source, output),
        "request",
        "status",
        "city",
        "waiting_count",
    ) == [
        ("**", "skipped", None, 0),
        ("Corner Delis", "fuzzy", "Ely", 1),
        ("Harbor Wok", "search", None, 2),
        ("Mystery", "llm_queued", None, 1),
    ]
    enrich.resolve_on_demand(spark, source, output)
    assert read_validated_links(spark, output) == [
        ("t1", "corner deli", "fuzzy"),
        ("t2", "harbor wok", "search"),
        ("t3", "harbor wok", "search"),
    ]
    assert stored(spark, output, "merchants", "source") == ["searxng", None]
    assert stored(spark, output, "llm_prompts", "transaction_id") == ["t5"]
    assert stored(spark, output, "enrichment_runs", "id", *enrich.RUN_COUNTS) == [
        (1, 4, 3, 1),
        (2, 1, 0, 0),
    ]


def test_command_model_reads_stdin_and_returns_none_on_failure_or_timeout():
    def build_python_command(code: str) -> str:
        return shlex.join([sys.executable, "-c", code])

    assert (
        command_model(build_python_command("print(input().upper())"))("deli").strip()
        == "DELI"
    )
    assert command_model(build_python_command("raise SystemExit(1)"))("deli") is None
    assert (
        command_model(build_python_command("import time; time.sleep(9)"), timeout=0.2)(
            "deli"
        )
        is None
    )


def test_answer_files_upsert_links_using_latest_line(spark, source, output, tmp_path):
    def make_answer(transaction_id: str, raw_name: str, answer: str) -> str:
        return json.dumps(
            {"transaction_id": transaction_id, "raw_name": raw_name, "answer": answer}
        )

    answers_dir = tmp_path / "answers"
    answers_dir.mkdir()
    (answers_dir / "1.jsonl").write_text(
        "\n".join(
            [
                make_answer("open", "a", "Café É"),
                "",
                '{"cut',
                make_answer("masked", "", "UNKNOWN"),
            ]
        )
    )
    (answers_dir / "2.jsonl").write_text(
        "\n".join(
            [
                make_answer("open", "b", "CAFÉ É"),
                make_answer("linked", "c", "Corner Deli"),
            ]
        )
    )
    result_df = resolve.apply_llm_answers(
        spark, source, output, answer_files=str(answers_dir)
    )
    assert values(result_df, "line_id", "merchant_name", "replaces_link") == [
        (1, "Café É", False),
        (4, None, None),
        (5, "Café É", True),
        (6, "Corner Deli", True),
    ]
    links = stored(
        spark, output, "transaction_merchants", "raw_name", "id", "created_at"
    )
    resolve.apply_llm_answers(spark, source, output, answer_files=str(answers_dir))
    assert (
        stored(spark, output, "transaction_merchants", "raw_name", "id", "created_at")
        == links
    )
    assert [row[0] for row in links] == ["b", "c"]
    assert read_validated_links(spark, output) == [
        ("linked", "corner deli", "llm"),
        ("open", "café é", "llm"),
    ]
    assert stored(spark, output, "review_queue", "transaction_id") == ["masked"]
    assert stored(spark, output, "quarantine", "record_id", "content") == [(3, '{"cut')]


def test_bootstrap_resumes_after_crash_and_ignores_existing_tables(
    spark, source, tables, output
):
    bank_records = [
        record("b1", name="X", merchant_name="Deli"),
        record("b2", name="Wok Bar"),
        record("b3", name="***"),
    ]
    tables(
        bank_pages=[history(1, *bank_records)],
        journal_lines=[line("review_queue", {"transaction_id": "b3"})],
    )
    install_starter_rules(spark, source, output)
    with stopped_before_commit("resolve_by_rules"):
        flows.bootstrap_store(spark, source, output)
    flows.bootstrap_store(spark, source, output)
    assert read_validated_links(spark, output) == [
        ("b1", "deli", "exact"),
        ("b2", "wok bar", "parsed"),
    ]
    assert stored(spark, output, "review_queue", "transaction_id") == ["b3"]
    with pytest.raises(ValueError):
        flows.bootstrap_store(spark, source, source)


@pytest.mark.parametrize("stop_at", [None, "apply_llm_answers"])
def test_daily_flow_produces_same_tables_after_crash(
    spark, source, tables, output, stop_at
):
    changes = {
        "modified": [record("linked", amount=3), record("open2", name="Harbor Woks")],
        "removed": [record("exact")],
    }
    answers = [
        line("llm_answers", {"transaction_id": txn_id, "answer": "Gift Shop"})
        for txn_id in ("open", "fuzzy")
    ]
    tables(bank_pages=[page(1, changes)], journal_lines=answers)
    if stop_at:
        with stopped_before_commit(stop_at):
            flows.sync_enrich_serve(spark, source, output)
    spending_df = flows.sync_enrich_serve(spark, source, output)
    # Rerunning the matching step would link "Harbor Woks" to the merchant created by the first pass.
    assert values(
        spending_df, "normalized_name", "total_spent", "transaction_count"
    ) == [
        ("corner deli", 13, 2),
        ("gift shop", 7.5, 1),
        ("harbor wok", 20, 2),
    ]
    runs = stored(
        spark, output, "enrichment_runs", "id", "status", "transactions_processed"
    )[1:]
    assert [run[1:] for run in runs] == [("failed", None)] * bool(stop_at) + [
        ("completed", 6)
    ]
