"""Cross-check entry points against their reference SQL, on both regular and edge-case datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

import tallybrook
from tallybrook.cli import discover_entry_points
from tallybrook.cross_check import load_sql
from tests.support import difference, run_sql

FUNCTIONS = discover_entry_points()
STATEMENTS = {
    path.stem: path.stem
    for path in Path(tallybrook.__file__).parent.glob("*/sql/*.sql")
    if path.stem in FUNCTIONS
}
STATEMENTS["stream_sync_ledger"] = "sync_ledger"


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward):
    """Run all selected comparisons concurrently, since each is small and leaves most cores idle."""
    sample_dirs = {"plain": str(data_dir / "sf0.01"), "awkward": awkward}

    def run_comparison(name: str, sample: str) -> tuple[pa.Table, pa.Table]:
        return FUNCTIONS[name](spark, sample_dirs[sample]).toArrow(), run_sql(
            load_sql(STATEMENTS[name]), sample_dirs[sample]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["sample"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_comparison_detects_mismatches_and_ignores_row_order():
    table = pa.table({"a": [1, 2], "b": [0.5, None]})
    assert difference(table, table.take([1, 0])) is None
    assert difference(table, table.take([0]))
    assert difference(table, table.take([0, 0]))
    assert difference(table, table.select(["b", "a"]))
    assert difference(table, pa.table({"a": [1, 2], "b": [0.5001, None]}))
