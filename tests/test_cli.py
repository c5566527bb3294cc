from __future__ import annotations

import json
from pathlib import Path

import pytest

from tallybrook import cli
from tests.support import link, merchant, transaction


@pytest.fixture
def run(spark, tables, capsys):
    """Return a function that runs a CLI command on a small store and parses the JSON lines it prints."""
    source = tables(
        ledger=[
            transaction(f"t{day}", "DELI", merchant_name="Deli", date=f"2026-09-0{day}")
            for day in range(1, 6)
        ],
        merchants=[merchant(1, "Deli", category="cafe")],
        transaction_merchants=[link(f"t{day}", 1) for day in range(1, 4)],
    )

    def run_command(name: str, *args: str) -> list[dict]:
        cli.main([name, source, *args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def ids(rows: list[dict]) -> list[str]:
    return [row["transaction_id"] for row in rows]


def test_reports_print_json_lines_newest_first(run):
    assert ids(
        run("category-transactions", "--category", "cafe", "--since", "2026-09-02")
    ) == ["t3", "t2"]
    assert ids(run("merchant-transactions", "--search", "ELI")) == ["t3", "t2", "t1"]
    assert ids(run("unresolved-transactions")) == ["t5", "t4"]
    assert ids(run("unresolved-transactions", "--limit", "1")) == ["t5"]
    assert (
        run("top-merchants-by-spending")[0].items()
        >= {"total_spent": 30, "city": None}.items()
    )


def test_jobs_print_metrics_and_can_save_output_rows(run, output, tmp_path):
    metric_rows = run("seed-merchants", output, "--save", str(tmp_path / "rows"))
    assert {row["metric"]: row["value"] for row in metric_rows} == {
        "merchants_created": 0,
        "links_created": 2,
        "unlinked": 0,
    }
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in (tmp_path / "rows").glob("*.json")
        )
        == 5
    )


def test_dry_run_prints_rows_and_writes_nothing(run, output):
    assert [
        row["outcome"]
        for row in run("reconcile-merchant-geography", output, "--dry-run")
    ] == ["unchanged"]
    assert not Path(output).exists()


def test_every_entry_point_has_a_command_with_help():
    help_text = cli.build_parser().format_help()
    assert all(
        name.replace("_", "-") in help_text for name in cli.discover_entry_points()
    )
