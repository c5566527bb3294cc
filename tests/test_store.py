"""Tests for atomic commits, store layering and schema validation."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybrook import session
from tallybrook.jobs.tables import (
    compact_tables,
    migrate_table,
    publish_enriched_ledger,
)
from tallybrook.sources import store as store_module
from tallybrook.sources.drift import SchemaError
from tallybrook.sources.store import Store
from tests.support import (
    account,
    make_arrow_table,
    read_report_metrics,
    make_df,
    link,
    merchant,
    stored,
    transaction,
    values,
)


@pytest.fixture
def source(tables) -> str:
    return tables(
        ledger=[transaction("t1", "One"), transaction("t2", "Two")],
        merchants=[merchant(1, "One", geo_source="plaid")],
        transaction_merchants=[link("t1", 1)],
    )


def change(spark, transaction_id: str, name: str, removed: bool = False) -> dict:
    return {
        "ledger": make_df(
            spark, transaction_id=[transaction_id], name=[name], removed=[removed]
        )
    }


def test_upserts_update_insert_delete_and_reinsert(spark, source, output, monkeypatch):
    monkeypatch.setattr(store_module, "MERGED_FOLDERS", 2)
    store = Store.for_job(spark, source, output)
    for change_args in (
        ("t2", "Edited"),
        ("t1", "", True),
        ("t2", "", True),
        ("t3", "Three"),
        ("t1", "Back"),
    ):
        store.publish("edit", upsert=change(spark, *change_args))
    assert stored(spark, output, "ledger", "transaction_id", "name") == [
        ("t1", "Back"),
        ("t3", "Three"),
    ]
    assert stored(spark, source, "ledger", "name") == ["One", "Two"]


def test_file_set_count_stays_small_across_many_appends(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_FOLDERS", 3)
    file_set_counts = []
    for batch in range(10):
        Store.for_job(spark, source, output).publish(
            "log", append={"synced_pages": make_df(spark, page_id=[batch])}
        )
        file_set_counts.append(len(Store(spark, output).file_sets("synced_pages")))
    assert file_set_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert stored(spark, output, "synced_pages", "page_id") == list(range(10))


def test_modified_table_is_pinned_while_other_tables_track_landing_dir(
    spark, tables, output
):
    source = tables(accounts=[account("a1")])

    def append_to_source(transaction_id: str) -> None:
        df = make_df(
            spark, transaction_id=[transaction_id], payment_channel=["in store"]
        )
        df.write.partitionBy("payment_channel").parquet(
            f"{source}/ledger.parquet", mode="append"
        )

    append_to_source("t1")
    Store.for_job(spark, source, output).publish(
        "edit", upsert=change(spark, "t2", "Two")
    )
    append_to_source("t3")
    tables(accounts=[account("a1"), account("a2")])
    assert stored(spark, output, "ledger", "transaction_id", "payment_channel") == [
        ("t1", "in store"),
        ("t2", None),
    ]
    assert stored(spark, output, "accounts", "account_id") == ["a1", "a2"]


def test_failed_write_commits_nothing(spark, source, output):
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('no good')) AS name"
    )
    with pytest.raises(Exception, match="no good"):
        Store.for_job(spark, source, output).publish(
            "edit", upsert=change(spark, "t1", "New"), append={"merchants": failing_df}
        )
    assert values(Store.for_job(spark, source, output).read("ledger"), "name") == [
        "One",
        "Two",
    ]


def test_reads_are_snapshot_isolated_and_conflicting_commit_is_rejected(spark, source):
    reader = Store(spark, source)
    writer = Store.for_job(spark, source, source)
    writer.publish("edit", upsert=change(spark, "t1", "New"))
    assert values(reader.read("ledger"), "name") == ["One", "Two"]
    with pytest.raises(FileExistsError):
        reader.publish("edit", clear=["ledger"])
    assert stored(spark, source, "ledger", "name") == ["New", "Two"]


def test_dry_run_layers_on_base_store_without_modifying_it(spark, source, output):
    Store.for_job(spark, source, output).publish(
        "edit", upsert=change(spark, "t1", "Live")
    )
    dry_run_store = Store.for_job(spark, output, None)
    dry_run_store.publish("edit", upsert=change(spark, "t2", "Trial"))
    assert values(dry_run_store.read("ledger"), "name") == ["Live", "Trial"]
    assert stored(spark, output, "ledger", "name") == ["Live", "Two"]
    assert session.get_checkpoint_dir(spark) in dry_run_store.folder.uri


def test_invalid_locations_raise_but_derived_tables_default_to_empty(
    spark, source, output, tmp_path
):
    assert stored(spark, source, "receipt_line_items", "id") == []
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).read("bank_pages")
    Store.for_job(spark, source, output).publish("edit")
    with pytest.raises(ValueError):
        Store.for_job(spark, str(tmp_path), output)


def test_reads_source_tables_from_json_lines_or_csv(spark, source):
    Path(source, "ledger.json").write_text(
        '{"transaction_id": "t3", "name": "Three", "amount": 1.5}\n'
    )
    Path(source, "rule_entries.csv").write_text(
        'rule_id,rule_set,term,maps_to,detail\n1,strip_prefix,"A ""B"" ",,\n'
    )
    assert stored(spark, source, "ledger", "name", "amount") == [
        ("One", 10),
        ("Three", 1.5),
        ("Two", 10),
    ]
    assert stored(spark, source, "rule_entries", "term", "maps_to") == [
        ('A "B" ', None)
    ]
    Path(source, "ledger.json").write_text(
        '{"transaction_id": "t3", "amount": "much"}\n'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stored(spark, source, "ledger", "amount")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.get_checkpoint_dir(configured_spark) == "hdfs:///shared"


def test_compaction_preserves_rows_in_plain_parquet_files(spark, source, output):
    Store.for_job(spark, source, output).publish(
        "edit", upsert=change(spark, "t1", "", removed=True)
    )
    assert values(
        compact_tables(spark, source, output, tables=["ledger"]),
        "table_name",
        "row_count",
    ) == [("ledger", 1)]
    assert values(
        spark.read.parquet(*Store(spark, output).file_sets("ledger")), "name"
    ) == ["Two"]
    with pytest.raises(ValueError):
        compact_tables(spark, source, output, tables=["change_log"])


def test_migration_adds_missing_columns_idempotently(spark, source, output):
    pq.write_table(
        make_arrow_table("merchants", [merchant(2, "Old")]).drop(["geo_source"]),
        f"{source}/merchants.parquet",
    )
    assert values(migrate_table(spark, source, output), "name", "geo_source") == [
        ("Old", None)
    ]
    assert [
        label.rpartition(" ")[2]
        for label in read_report_metrics(spark, output, "migrate_table")
    ] == ["geo_source"]
    assert values(migrate_table(spark, source, output), "name", "geo_source") == [
        ("Old", None)
    ]
    assert read_report_metrics(spark, output, "migrate_table") == {}


@pytest.mark.parametrize(
    "columns", [{"id": ["text"]}, {"id": [1], "notes": ["kept by hand"]}, None]
)
def test_migration_rejects_type_mismatch_extra_column_or_missing_file(
    spark, source, output, tmp_path, columns
):
    path = str(tmp_path / "old.parquet")
    if columns:
        pq.write_table(pa.table(columns), path)
    with pytest.raises(SchemaError):
        migrate_table(spark, source, output, file_sets=[path])
    assert not Path(output).exists()


def test_publish_enriched_ledger_validates_input_schema(spark, source, output):
    assert values(
        publish_enriched_ledger(spark, source, output), "raw_name", "merchant_id"
    ) == [
        ("One", 1),
        ("Two", None),
    ]
    pq.write_table(
        make_arrow_table("ledger", [transaction("t9")]).drop(["amount"]),
        f"{source}/ledger.parquet",
    )
    with pytest.raises(SchemaError, match="amount"):
        publish_enriched_ledger(spark, source, output)
    assert stored(spark, output, "enriched_ledger", "transaction_id") == ["t1", "t2"]
