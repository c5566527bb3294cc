"""Streaming tests for late and duplicate files and crash recovery. The malformed input is synthetic."""

from __future__ import annotations

import json
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tallybrook.sources.store import Store
from tallybrook.streaming import feed
from tallybrook.streaming.alerts import stream_confirm_alerts
from tallybrook.streaming.days import DayPartitionedState
from tallybrook.streaming.landing import BATCH_BYTES_SETTING
from tallybrook.streaming.signals import stream_dedupe_signals
from tallybrook.streaming.spending import stream_spending_windows
from tests.support import (
    account,
    make_arrow_table,
    line,
    merchant,
    page,
    record,
    stopped_before_commit,
    stored,
    transaction,
    values,
)
from tests.test_plans import explain_plan

NEWER_PAGE = page(
    2,
    {
        "modified": [record("t1", name="Corner Deli"), record("t3", name="**")],
        "removed": [record("t2")],
    },
)
OLDER_PAGE = page(
    1,
    {
        "added": [
            record(transaction_id, name="***", pending=True)
            for transaction_id in ("t1", "t2", "t3", "t4")
        ]
    },
)


@pytest.fixture
def source(tables) -> str:
    return tables(
        ledger=[transaction("t0", "Stored")],
        accounts=[account(mask="1111")],
        merchants=[merchant(7, "Corner Deli")],
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a new file to a table's landing directory and returns that directory."""
    file_counter, start_time = count(), time.time()

    def write_landing_file(table: str, *rows: dict) -> str:
        landing_dir = tmp_path / "landing" / table
        landing_dir.mkdir(parents=True, exist_ok=True)
        file_index = next(file_counter)
        pq.write_table(
            make_arrow_table(table, list(rows), first_id=100 * file_index),
            tmp_path / "arriving",
        )
        os.utime(tmp_path / "arriving", (start_time + file_index,) * 2)
        (tmp_path / "arriving").rename(landing_dir / f"{file_index}.parquet")
        return str(landing_dir)

    return write_landing_file


@pytest.fixture
def state_rows(monkeypatch) -> list[int]:
    """Record the number of state store rows after each micro-batch of the test's streams."""
    row_counts = []
    original_stop = StreamingQuery.stop

    def record_and_stop(query: StreamingQuery) -> None:
        row_counts.extend(
            sum(operator.numRowsTotal for operator in progress.stateOperators)
            for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    return row_counts


@pytest.fixture
def files_read(monkeypatch) -> list[int]:
    """Record how many state files from earlier micro-batches each micro-batch reads."""
    file_counts = []
    original_read = DayPartitionedState.read

    def read_and_record(state: DayPartitionedState, days):
        state_df = original_read(state, days)
        file_counts.append(len(state_df.inputFiles()))
        return state_df

    monkeypatch.setattr(DayPartitionedState, "read", read_and_record)
    return file_counts


@pytest.fixture
def file_by_file(settings) -> None:
    settings({BATCH_BYTES_SETTING: "1"})


def day(offset: int) -> str:
    return str(date(2026, 1, 5) + timedelta(days=offset))


def make_signal(name: str, created_at: str) -> dict:
    return line("signals", {"name": name, "created_at": created_at})


def crash_after_commit(run_stream) -> None:
    """Crash a stream after the store commits a batch but before Spark checkpoints it, so it is replayed on restart."""
    original_publish = Store.publish

    def publish_and_crash(*args, **kwargs) -> None:
        original_publish(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with patch.object(Store, "publish", publish_and_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        run_stream()


def test_late_page_does_not_overwrite_updates_or_restore_deleted_rows(
    spark, source, output, land
):
    crash_after_commit(
        lambda: feed.stream_sync_ledger(
            spark, source, output, landing=land("bank_pages", NEWER_PAGE, page(3, None))
        )
    )
    ledger_df = feed.stream_sync_ledger(
        spark,
        source,
        output,
        landing=land("bank_pages", OLDER_PAGE, NEWER_PAGE, page(3, None)),
    )
    assert values(ledger_df, "transaction_id", "name") == [
        ("t0", "Stored"),
        ("t1", "Corner Deli"),
        ("t3", "**"),
        ("t4", "***"),
    ]
    assert stored(spark, output, "change_log", "page_id") == [1] * 4 + [2] * 3
    assert stored(spark, output, "quarantine", "record_id") == [3]


def test_reads_pages_from_json_lines(spark, source, output, tmp_path):
    landing_dir = tmp_path / "pages.json"
    landing_dir.mkdir()
    (landing_dir / "1").write_text(json.dumps(NEWER_PAGE, default=datetime.isoformat))
    assert values(
        feed.stream_sync_ledger(spark, source, output, landing=str(landing_dir)),
        "transaction_id",
    ) == ["t0", "t1", "t3"]


def test_restart_fails_when_checkpoint_is_missing(spark, source, output, land):
    Store.for_job(spark, source, output).publish("stream_sync_ledger", mark=4)
    with pytest.raises(FileNotFoundError, match="_streams"):
        feed.stream_sync_ledger(
            spark, source, output, landing=land("bank_pages", NEWER_PAGE)
        )


def test_stream_with_trigger_interval_runs_until_stopped(spark, source, output, land):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while (
            Store.for_job(spark, source, output).mark("stream_spending_windows")
            < batch_id
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    landing_dir = land("ledger", transaction("t1"))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_spending_windows,
            spark,
            source,
            output,
            landing=landing_dir,
            every="1 second",
        )
        try:
            wait_for_batch(0)
            land("ledger", transaction("t2"))
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(stream_future.result(), "grain", "total_spent") == [
        ("day", 20),
        ("week", 20),
    ]


def test_transaction_state_survives_a_restart(spark, source, output, land):
    crash_after_commit(
        lambda: feed.stream_transaction_state(
            spark, source, output, landing=land("bank_pages", NEWER_PAGE)
        )
    )
    assert stored(spark, output, "transaction_states", "state") == [
        "posted",
        "posted",
        "removed",
    ]
    states_df = feed.stream_transaction_state(
        spark, source, output, landing=land("bank_pages", OLDER_PAGE, NEWER_PAGE)
    )
    assert values(states_df, "transaction_id", "state", "change_count") == [
        ("t1", "posted", 2),
        ("t2", "removed", 2),
        ("t3", "posted", 2),
        ("t4", "pending", 1),
    ]


def test_match_results_are_upserted_and_deleted(spark, source, output, land):
    with stopped_before_commit("stream_link_new_transactions"):
        feed.stream_link_new_transactions(
            spark, source, output, landing=land("bank_pages", OLDER_PAGE)
        )
    match_results_df = feed.stream_link_new_transactions(
        spark, source, output, landing=land("bank_pages", NEWER_PAGE)
    )
    assert values(match_results_df, "transaction_id", "merchant_id") == [
        ("t1", 7),
        ("t3", None),
        ("t4", None),
    ]
    assert stored(spark, output, "review_queue", "transaction_id") == [
        "t1",
        "t2",
        "t3",
        "t4",
    ]


def test_alerts_are_buffered_until_matched_and_confirmed_once(
    spark, source, output, land
):
    def land_and_confirm(pages: list[dict], alerts: list[dict]) -> list[tuple]:
        landing_dirs = {
            "landing": land("bank_pages", *pages),
            "alert_landing": land("bank_alerts", *alerts),
        }
        return values(
            stream_confirm_alerts(spark, source, output, **landing_dirs),
            "alert_id",
            "transaction_id",
        )

    early_alert = {
        "alert_id": 1,
        "item_id": "i1",
        "mask": "1111",
        "amount": "10.01",
        "date": "2026-09-28",
    }
    unmatched_alerts = [
        early_alert | {"alert_id": 2, "mask": "2222"},
        early_alert | {"alert_id": 3, "date": "2026-09-27"},
    ]
    assert land_and_confirm([], [early_alert, *unmatched_alerts]) == []
    assert land_and_confirm([page(1, {"added": [record("t1")]})], [early_alert]) == [
        (1, "t1")
    ]
    update_page = page(
        2, {"modified": [record("t1", amount=10.02)], "removed": [record("t1")]}
    )
    assert land_and_confirm(
        [update_page], [early_alert | {"alert_id": 4, "mask": None}]
    ) == [(1, "t1"), (4, "t1")]


def test_skewed_amount_is_salted_and_state_keeps_one_row_per_alert(
    spark, source, output, land
):
    base_alert = {
        "item_id": "i1",
        "mask": "1111",
        "amount": "10.00",
        "date": "2026-09-30",
    }
    alerts_dir = land(
        "bank_alerts", *[base_alert] * 900, *[base_alert | {"mask": "2222"}] * 100
    )
    pages_dir = land(
        "bank_pages", page(1, {"added": [record(f"t{i}") for i in range(20)]})
    )
    confirmed_df = stream_confirm_alerts(
        spark, source, output, landing=pages_dir, alert_landing=alerts_dir
    )
    assert values(
        confirmed_df, "count(*)", "count(DISTINCT alert_id, transaction_id)"
    ) == [(18_000, 18_000)]
    assert (
        spark.read.parquet(f"{output}/_streams/stream_confirm_alerts-days")
        .filter("kind = 'alert'")
        .count()
        == 1000
    )


def test_replay_resumes_without_success_markers(spark, source, output, settings):
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    with stopped_before_commit("replay"):
        stream_spending_windows(spark, source, output)
    for _ in range(2):
        assert values(
            stream_spending_windows(spark, source, output), "total_spent"
        ) == [10, 10]


def test_late_row_updates_window_aggregates(spark, source, output, land):
    initial_rows = [
        transaction("t1", date="2026-06-07"),
        transaction("t2", date="2026-09-07"),
    ]
    crash_after_commit(
        lambda: stream_spending_windows(
            spark, source, output, landing=land("ledger", *initial_rows)
        )
    )
    windows_df = stream_spending_windows(
        spark,
        source,
        output,
        landing=land("ledger", transaction("t3", date="2026-06-01")),
    )
    weekly_totals = values(
        windows_df.filter("grain = 'week'"), "window_start", "total_spent"
    )
    assert weekly_totals == [(date(2026, 6, 1), 20), (date(2026, 9, 7), 10)]


def test_signals_are_deduplicated_regardless_of_lateness(spark, source, output, land):
    initial_lines = [
        make_signal("Deli", "2026-01-01"),
        make_signal("Deli", "2026-10-01"),
        line("signals", "{"),
        line("signals", "{"),
    ]
    crash_after_commit(
        lambda: stream_dedupe_signals(
            spark, source, output, landing=land("journal_lines", *initial_lines)
        )
    )
    late_lines = [
        make_signal(" DELI", "2026-01-01"),
        make_signal("Wok", "2025-01-01"),
        make_signal("wok", "2025-01-01"),
    ]
    deduplicated_df = stream_dedupe_signals(
        spark, source, output, landing=land("journal_lines", *late_lines)
    )
    assert values(deduplicated_df, "venue_key", "string(signal_date)") == [
        ("deli", "2026-01-01"),
        ("deli", "2026-10-01"),
        ("wok", "2025-01-01"),
    ]
    assert values(deduplicated_df.filter("venue_key = 'deli'"), "name") == [
        "Deli",
        "Deli",
    ]
    assert stored(spark, output, "quarantine", "record_id") == [2, 3]


def test_malformed_line_is_quarantined_once_across_batches(
    spark, source, output, land, file_by_file
):
    for line_ids in ([5, 6], [6, 9], [2, 5]):
        landing_dir = land(
            "journal_lines",
            *(
                make_signal("deli", day(0)) | {"line_id": n, "line": "{cut"}
                for n in line_ids
            ),
        )
    stream_dedupe_signals(spark, source, output, landing=landing_dir)
    quarantine_df = Store.for_job(spark, source, output).read("quarantine")
    assert sorted(row.record_id for row in quarantine_df.collect()) == [2, 5, 6, 9]


def test_alert_matching_prunes_day_partitions(
    spark, source, output, land, file_by_file, files_read
):
    def make_alert(alert_id: int, day_offset: int) -> dict:
        return {
            "alert_id": alert_id,
            "item_id": "i1",
            "amount": "10.00",
            "date": day(day_offset),
        }

    # Each batch contains a new alert and the charge that matches the previous batch's alert.
    for batch_id in range(4):
        alerts_dir = land("bank_alerts", make_alert(batch_id, 10 * batch_id))
        pages_dir = land(
            "bank_pages",
            page(
                batch_id,
                {"added": [record(f"t{batch_id}", date=day(10 * batch_id - 7))]},
            ),
        )
    stream_confirm_alerts(
        spark, source, output, landing=pages_dir, alert_landing=alerts_dir
    )
    assert files_read == [0, 1, 1, 1]

    land("bank_alerts", make_alert(9, 1), make_alert(0, 0))
    with stopped_before_commit("stream_confirm_alerts"):
        stream_confirm_alerts(
            spark, source, output, landing=pages_dir, alert_landing=alerts_dir
        )
    confirmed_df = stream_confirm_alerts(
        spark, source, output, landing=pages_dir, alert_landing=alerts_dir
    )
    assert values(confirmed_df, "alert_id", "transaction_id") == [
        (0, "t1"),
        (1, "t2"),
        (2, "t3"),
        (9, "t1"),
    ]


def test_spending_state_is_bounded_and_rows_are_counted_exactly_once(
    spark, source, output, land, file_by_file, state_rows
):
    # Each batch covers ten new days, the days around the watermark, the first day, and a pre-epoch date.
    batches = [
        [*range(10 * batch_id - 16, 10 * batch_id + 10), -16, -30_000]
        for batch_id in range(5)
    ]
    for day_offsets in batches:
        landing_dir = land(
            "ledger", *(transaction("t", date=day(offset)) for offset in day_offsets)
        )
    windows_df = stream_spending_windows(spark, source, output, landing=landing_dir)
    all_offsets = [offset for day_offsets in batches for offset in day_offsets]
    expected = Counter(("day", day(n)) for n in all_offsets) + Counter(
        ("week", day(n - n % 7)) for n in all_offsets
    )
    actual = values(
        windows_df, "grain", "string(window_start)", "transaction_count", "total_spent"
    )
    assert actual == sorted(
        (*window, row_count, 10 * row_count) for window, row_count in expected.items()
    )
    assert state_rows[1:] == [14, 14, 14, 14, 4]


def test_signal_state_and_file_reads_are_bounded(
    spark, source, output, land, file_by_file, state_rows, files_read
):
    # Each batch repeats the previous twenty days and adds a new venue on the first day and a pre-epoch signal.
    batches = [
        [
            *(("deli", n) for n in range(10 * batch_id - 20, 10 * batch_id + 10)),
            (f"v{batch_id}", -20),
            ("inn", -30_000),
        ]
        for batch_id in range(5)
    ]
    for signals in batches:
        landing_dir = land(
            "journal_lines",
            *(make_signal(name, day(offset)) for name, offset in signals),
        )
    with stopped_before_commit("stream_dedupe_signals"):
        stream_dedupe_signals(spark, source, output, landing=landing_dir)
    deduplicated_df = stream_dedupe_signals(spark, source, output, landing=landing_dir)
    expected = {(name, day(offset)) for signals in batches for name, offset in signals}
    assert values(deduplicated_df, "venue_key", "string(signal_date)") == sorted(
        expected
    )
    assert len(set(state_rows[1:-1])) == 1 and state_rows[-1] <= 14
    assert files_read[-1] <= 20


def test_tombstone_persists_across_batches_without_streaming_state(
    spark, source, output, land, file_by_file, state_rows
):
    later_pages = [
        page(page_id, {"added": [record(f"t{page_id}")]}) for page_id in (10, 11)
    ]
    for incoming_page in (NEWER_PAGE, *later_pages, OLDER_PAGE, NEWER_PAGE):
        landing_dir = land("bank_pages", incoming_page)
    states_df = feed.stream_transaction_state(
        spark, source, output, landing=landing_dir
    )
    assert values(
        states_df.filter("transaction_id = 't2'"), "state", "change_count"
    ) == [("removed", 2)]
    assert state_rows == [0] * 5

    batch_df = spark.createDataFrame(
        make_arrow_table("bank_pages", [page(12, {"added": [record("t2")]})])
    )
    latest_df, _ = feed._get_batch_updates(
        Store(spark, output), "state_entries", batch_df, []
    )
    assert "GreaterThanOrEqual(page_id,12)" in explain_plan(latest_df)
