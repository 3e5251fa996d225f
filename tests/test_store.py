"""Test commits, compaction and keyed tables using a reference dict and simulated crashes."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from riskframe.operators.rows import create_local_df
from riskframe.operators.upsert import KeyedTable
from riskframe.sources import store as store_module
from riskframe.sources.store import TableStore
from tests.support import stopping_before, collect_tuples

PRICES = KeyedTable("prices", ["item"], version=["day"])


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    return TableStore(spark, str(tmp_path))


def prices(spark, rows):
    return create_local_df(spark, rows, "item int, day int")


def test_store_compacts_and_recovers_from_crash_at_any_commit(
    spark, store, tmp_path, monkeypatch
):
    def append_number(number):
        with store.commit() as commit:
            commit.append("numbers", spark.range(number, number + 1, numPartitions=1))

    for number in range(14):
        with stopping_before(monkeypatch, "_commits"):
            append_number(-1)
        append_number(number)
        assert collect_tuples(store.tables().read("numbers")) == [
            (n,) for n in range(number + 1)
        ]
    assert len(store.tables().parts("numbers")) <= 3
    assert len(list(tmp_path.glob("data-*"))) <= 8


def test_truncated_manifest_falls_back_to_previous_commit(spark, store, tmp_path):
    for row_count in (1, 2, 3):
        with store.commit() as commit:
            commit.replace("numbers", spark.range(row_count))
    manifest_path = store_module._manifest_path(store.path, 3)
    store_module.files.write_text(
        spark, manifest_path, Path(manifest_path).read_text()[:-5]
    )
    assert (store.tables().version, store.tables().read("numbers").count()) == (2, 2)
    with pytest.raises(FileNotFoundError):
        store.tables().read("absent")


def test_single_key_upsert_does_not_rewrite_existing_files(spark, store):
    def get_file_mtimes():
        paths = store.tables().read(PRICES.name).inputFiles()
        return {path: Path(urlparse(path).path).stat().st_mtime_ns for path in paths}

    with store.commit() as commit:
        PRICES.merge(commit, prices(spark, [(item, 1) for item in range(1000)]))
    mtimes_before = get_file_mtimes()
    with store.commit() as commit:
        PRICES.merge(commit, prices(spark, [(5, 2)]))
    assert mtimes_before.items() < get_file_mtimes().items()
    assert store.tables().parts(PRICES.name)[-1].count() == 1
    current_df = PRICES.read(store.tables())
    assert collect_tuples(current_df) == [
        (item, 1 + (item == 5)) for item in range(1000)
    ]
    assert (
        "LeftAnti, BuildRight"
        in current_df._jdf.queryExecution().sparkPlan().toString()
    )


def test_upserts_and_deletes_match_reference_dict(spark, either_size, store):
    rng = random.Random(2)
    expected = {
        item: rng.randrange(50)
        for item in rng.sample(range(10**9), 20_000) + [*range(8)]
    }
    with store.commit() as commit:
        PRICES.merge(commit, prices(spark, expected.items()))
    for _ in range(6):
        deletes = [(rng.randrange(8), None)]
        upserts = [(rng.randrange(8), rng.randrange(50)) for _ in range(5)]
        with store.commit() as commit:
            PRICES.delete(commit, prices(spark, deletes))
            PRICES.merge(commit, prices(spark, upserts))
        expected.pop(deletes[0][0], None)
        for item, day in upserts:
            expected[item] = max(day, expected.get(item, day))
        lookup_keys_df = prices(spark, [(item, None) for item in range(8)])
        expected_matches = [row for row in sorted(expected.items()) if row[0] < 8]
        assert (
            collect_tuples(PRICES.rows_for(store.tables(), lookup_keys_df))
            == expected_matches
        )
    assert collect_tuples(PRICES.read(store.tables())) == sorted(expected.items())
