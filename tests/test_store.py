"""Tests for versioning, merging and compaction of stored tables."""

from __future__ import annotations

import random

import pyarrow.parquet
import pytest

from shopgraph.operators import upsert
from shopgraph.sources import store as store_module
from shopgraph.sources.store import Store, Table
from tests.comparison import collect_sorted_rows
from tests.rows import make_df

PAIRS_TABLE = Table("pairs", {"name": "string", "value": "int"}, key=["name"])
OTHER_TABLE = Table("others", PAIRS_TABLE.columns, key=["name"])


def write_values(txn, table, rows) -> None:
    """Upsert key-value rows. A null value deletes the key."""
    txn.merge(
        table,
        make_df(txn.spark, table.schema, rows),
        {"value": upsert.LAST_ROW},
        delete_when="value IS NULL",
    )


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    initial_snapshot = store.snapshot()
    with store.transaction() as txn:
        write_values(txn, PAIRS_TABLE, [("a", 1)])
        write_values(txn, OTHER_TABLE, [("b", 2)])
        assert collect_sorted_rows(txn.read(PAIRS_TABLE)) == [("a", 1)]
        assert collect_sorted_rows(Store(spark, str(tmp_path)).read(PAIRS_TABLE)) == []
    reopened_store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_store.read(PAIRS_TABLE)) + collect_sorted_rows(
        reopened_store.read(OTHER_TABLE)
    ) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(initial_snapshot.read(PAIRS_TABLE)) == []


def test_writes_timestamp_statistics_without_changing_session_conf(spark, tmp_path):
    conf_key = "spark.sql.parquet.outputTimestampType"
    table = Table("moments", {"moment": "timestamp"}, ["moment"])
    original_value = spark.conf.get(conf_key)
    with Store(spark, str(tmp_path)).transaction() as txn:
        txn.append(table, spark.sql("SELECT timestamp_micros(1) AS moment"))
    [part_file] = tmp_path.rglob("*.parquet")
    assert (
        pyarrow.parquet.read_metadata(part_file)
        .row_group(0)
        .column(0)
        .statistics.max_raw
        == 1
    )
    assert spark.conf.get(conf_key) == original_value


def test_failed_transaction_commits_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        write_values(txn, PAIRS_TABLE, [("a", 1)])
        raise KeyboardInterrupt
    with store.transaction() as txn:
        write_values(txn, PAIRS_TABLE, [("b", 2)])
    assert collect_sorted_rows(store.read(PAIRS_TABLE)) == [("b", 2)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), Store(
        spark, str(tmp_path)
    ).transaction() as slow_txn:
        write_values(slow_txn, PAIRS_TABLE, [("slow", 1)])
        with Store(spark, str(tmp_path)).transaction() as quick_txn:
            write_values(quick_txn, PAIRS_TABLE, [("quick", 1)])
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read(PAIRS_TABLE)) == [
        ("quick", 1)
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"MIN_ROWS_TO_NARROW": 1, "MAX_BROADCAST_BYTES": 0}],
    ids=["small", "large"],
)
def test_repeated_merges_with_compaction_match_reference_dict(
    spark, tmp_path, monkeypatch, limits
):
    for name, value in {"MAX_FOLDERS": 3, **limits}.items():
        monkeypatch.setattr(store_module, name, value)
    rng = random.Random(3)
    store = Store(spark, str(tmp_path))
    names = [None, *"abcdefghijklmnopqrstu"]
    batches = [dict.fromkeys(names, 0)]
    batches += [
        {name: rng.choice([None, 1, 2]) for name in rng.sample(names[:12], 7)}
        for _ in range(9)
    ]
    expected = {}
    for batch in batches:
        with store.transaction() as txn:
            write_values(txn, PAIRS_TABLE, batch.items())
        expected = {
            name: value
            for name, value in (expected | batch).items()
            if value is not None
        }
        actual = collect_sorted_rows(store.read(PAIRS_TABLE))
        assert (dict(actual), len(actual)) == (expected, len(expected))
        assert len(store.snapshot().folders[PAIRS_TABLE.name]) <= 3
