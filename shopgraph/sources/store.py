"""Versioned Parquet tables with upserts and atomic multi-table commits.

Plain Parquet has no ``MERGE INTO``, so every write goes to a new folder that holds only the changed rows, and a small
JSON manifest lists the folders that make up each version of the store::

    <root>/_versions/00000002.json
    <root>/<table>/_write=<id>/[<partition column>=<value>/]part-....parquet

A version is committed once its manifest exists. Readers therefore never see a partial load, a failed load leaves only
unreferenced folders, and write cost scales with the batch rather than the table. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import batched, count
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgraph.operators import upsert
from shopgraph.operators.frames import empty_frame, coalesce_if_small
from shopgraph.operators.key_filter import MATCH_ALL_FILTER, BloomFilter
from shopgraph.operators.skew import (
    MAX_BROADCAST_HASHES,
    MAX_LISTED_HASHES,
    is_small,
    prefilter_by_keys,
    build_duplicate_key_filter,
)
from shopgraph.operators.upsert import CHANGE_COLUMN, DELETE, INSERT, MergePolicy
from shopgraph.session import apply_defaults
from shopgraph.sources import files
from shopgraph.sources.parquet import write_with_metrics
from shopgraph.sources.scratch import MaterializedFrame, Scratch, scratch_path

VERSIONS_FOLDER = "_versions"

# On read, the keys of updated and deleted rows are broadcast up to this measured size and shuffled beyond it. The limit
# allows for a load reading a dozen tables at once.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024
BROADCAST_ROW_OVERHEAD_BYTES = 80
# Prefiltering a table by a batch's keys is cheaper than shuffling it once the table reaches this row count, or this
# ratio of stored rows to batch rows.
MIN_ROWS_TO_NARROW = 500_000
MIN_RATIO_FOR_PREFILTER = 50
# Minimum ratio of stored rows to batch rows for broadcasting all keys of a large batch rather than just the shared keys.
MIN_RATIO_FOR_LOOKUP = 8
# Up to this many keys are pushed down to Parquet as equality predicates. Beyond that, only their min/max range is.
MAX_PUSHDOWN_KEYS = 256
SORTED_PAGE_ROWS = 1024
# A table with more folders than this has its newest folders compacted into one.
MAX_FOLDERS = 24


@dataclass(frozen=True, eq=False)
class Table:
    """The schema, primary key and physical layout of a stored table.

    ``split_by`` is the partition column: one job writes all partitions, and each can be read without scanning the
    others. ``is_gathered`` also rebalances by that column so that each partition has few files. With ``sorted_by``,
    each file is sorted and has small pages, so a lookup on the first sort column skips most of the data.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]
    split_by: str | None = None
    is_gathered: bool = False
    sorted_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class TableWrite:
    """The manifest entry for one write to a table. IDs sort in write order."""

    write_id: str
    row_count: int
    superseding_bytes: int
    last_row_no: int = 0


class Snapshot:
    """A view of the tables at one version, with each job's progress marker."""

    def __init__(
        self,
        store: Store,
        version: int,
        folders: Mapping[str, list[TableWrite]],
        marks: Mapping[str, Any],
    ):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.folders = dict(folders)
        self.marks = dict(marks)

    def read(
        self, table: Table, within: Sequence[str] = (), keys_where: Column | None = None
    ) -> DataFrame:
        """Return the table's current rows, optionally filtered by partition values or a predicate on its key."""
        df = self._unsuperseded(table, self.folders.get(table.name, []), keys_where)
        if within:
            df = df.filter(F.col(table.split_by).isin(*within))
        return df.filter(f"{CHANGE_COLUMN} <> '{DELETE}'").selectExpr(*table.columns)

    def lookup(
        self, table: Table, lookup_keys: MaterializedFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return a superset of the rows matching ``lookup_keys``, which may be partial keys, without a shuffle.

        The first column's values are pushed down to Parquet, whose statistics skip non-matching pages and files.
        """
        columns = lookup_keys.rows.columns
        df = self.read(table, within, _build_pushdown_filter(lookup_keys, columns[0]))
        return prefilter_by_keys(df, lookup_keys.rows, columns, lookup_keys.row_count)

    @property
    def last_row_no(self) -> int:
        """The highest row number in any table, or 0. Rows with higher numbers arrive after all stored rows."""
        return max(
            (
                folder.last_row_no
                for writes in list(self.folders.values())
                for folder in writes
            ),
            default=0,
        )

    def last_row_no_of(self, table: Table) -> int:
        """Return the highest row number recorded for the table, or 0."""
        return max(
            (folder.last_row_no for folder in self.folders.get(table.name, [])),
            default=0,
        )

    def history(self, table: Table) -> DataFrame:
        """Return all rows in the table's folders, including those that later writes update or delete."""
        return self._scan(table, self.folders.get(table.name, []))

    def written_rows(self, table: Table) -> int:
        """Return an upper bound on the table's row count from metadata alone. 0 means empty."""
        return sum(folder.row_count for folder in self.folders.get(table.name, []))

    def _scan(self, table: Table, folders: Sequence[TableWrite]) -> DataFrame:
        schema = f"{table.schema}, {CHANGE_COLUMN} string, _write string"
        if not folders:
            return empty_frame(self.spark, schema)
        base_path = f"{self.store.root}/{table.name}"
        paths = [f"{base_path}/_write={folder.write_id}" for folder in folders]
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return coalesce_if_small(df, sum(folder.row_count for folder in folders))

    def _unsuperseded(
        self,
        table: Table,
        folders: Sequence[TableWrite],
        keys_where: Column | None = None,
    ) -> DataFrame:
        """Merge the folders on read, dropping rows whose key a later write updates or deletes."""

        def scan(writes: Sequence[TableWrite]) -> DataFrame:
            return (
                self._scan(table, writes)
                if keys_where is None
                else self._scan(table, writes).filter(keys_where)
            )

        df = scan(folders)
        superseding_writes = [
            folder for folder in folders[1:] if folder.superseding_bytes
        ]
        if not superseding_writes:
            return df
        superseding_keys = (
            scan(superseding_writes)
            .filter(f"{CHANGE_COLUMN} <> '{INSERT}'")
            .select(*table.key, "_write")
        )
        key_condition = " AND ".join(
            f"older.{key} <=> newer.{key}" for key in table.key
        )
        is_superseded = F.expr(f"{key_condition} AND older._write < newer._write")
        key_bytes = sum(folder.superseding_bytes for folder in superseding_writes)
        if key_bytes <= MAX_BROADCAST_BYTES:
            return df.alias("older").join(
                F.broadcast(superseding_keys).alias("newer"), is_superseded, "left_anti"
            )
        bloom_filter = BloomFilter.of(
            superseding_keys.select(*table.key),
            key_bytes // BROADCAST_ROW_OVERHEAD_BYTES,
        )
        candidates = bloom_filter.matching(df, table.key).alias("older")
        current = candidates.join(
            superseding_keys.alias("newer").hint("merge"), is_superseded, "left_anti"
        )
        return current.unionByName(bloom_filter.others(df, table.key))


class Transaction(Snapshot):
    """The next, uncommitted version. It reads its own writes, and threads may write different tables concurrently."""

    def __init__(self, base: Snapshot, scratch: Scratch):
        super().__init__(base.store, base.version + 1, base.folders, base.marks)
        self.base = base
        self.scratch = scratch
        self.tally: Counter[str] = Counter()
        self._tallied: dict[str, Mapping[str, str]] = {}
        self._write_numbers = count()
        self._written: dict[str, Table] = {}
        self._rows_to_narrow = MIN_ROWS_TO_NARROW

    def expect_batch(self, row_count: int) -> None:
        """Set the expected batch size, so that much larger tables use key lookups instead of full scans."""
        self._rows_to_narrow = min(
            MIN_ROWS_TO_NARROW,
            max(MIN_RATIO_FOR_PREFILTER * row_count, SORTED_PAGE_ROWS),
        )

    def count_writes(self, table: Table, conditions: Mapping[str, str]) -> None:
        """Register named SQL conditions. Later writes to the table add their matching row counts to ``tally``."""
        self._tallied[table.name] = conditions

    def is_large(self, *tables: Table) -> bool:
        """Return whether the base snapshot's tables are large enough to prefilter by a batch's keys before a join."""
        return sum(map(self.base.written_rows, tables)) >= self._rows_to_narrow

    def is_few(self, row_count: int, *tables: Table) -> bool:
        """Return whether a batch is small enough, in absolute terms or relative to the tables, to look up every key."""
        stored_row_count = sum(map(self.base.written_rows, tables))
        max_lookup_keys = min(
            stored_row_count // MIN_RATIO_FOR_LOOKUP, MAX_BROADCAST_HASHES
        )
        return row_count <= max_lookup_keys or is_small(self.spark, row_count)

    def contested_keys(
        self,
        table: Table,
        batch: MaterializedFrame,
        within: Sequence[str] = (),
        details: Table | None = None,
    ) -> BloomFilter:
        """Build a Bloom filter of the batch's keys that are duplicated or already in the table.

        False positives are possible, but rows that do not match are plain inserts. ``details`` is a second table with
        any number of rows per key. Keys shared with it are included too.
        """
        if self.is_few(batch.row_count, table):
            return MATCH_ALL_FILTER
        keys = batch.rows.select(*table.key)
        if details and self.written_rows(details):
            existing_keys = (
                self.history(table)
                .select(*table.key)
                .unionByName(self.history(details).select(*table.key))
            )
            return build_duplicate_key_filter(
                keys, batch.row_count, self.scratch.save, existing_keys
            )
        keys = keys.unionByName(self.read(table, within).select(*table.key))
        return build_duplicate_key_filter(keys, batch.row_count, self.scratch.save)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        policies: Mapping[str, MergePolicy] | None = None,
        delete_when: str = "false",
        within: Sequence[str] = (),
    ) -> None:
        """Upsert rows into the table. Their keys must be unique."""
        self.write(table, self.compare(table, df, policies, delete_when, within))

    def compare(
        self,
        table: Table,
        df: DataFrame,
        policies: Mapping[str, MergePolicy] | None = None,
        delete_when: str = "false",
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Compute the changes that ``merge`` would write, in the format returned by ``upsert.compare``.

        ``within`` lists the partition values that ``df`` can contain, so that all other partitions are pruned.
        """
        if not self.written_rows(table):
            return upsert.compare(None, df, table.key, policies, delete_when)
        if not self.is_large(table):
            return upsert.compare(
                self.read(table, within), df, table.key, policies, delete_when
            )
        compare = partial(
            upsert.compare, keys=table.key, policies=policies, delete_when=delete_when
        )
        # Cast keys to the table's types, since equal values of different types hash differently.
        batch = self.scratch.save(
            df.withColumns(
                {key: F.col(key).cast(table.columns[key]) for key in table.key}
            )
        )
        if self.is_few(batch.row_count, table):
            keys = MaterializedFrame(batch.rows.select(*table.key), batch.row_count)
            return compare(self.lookup(table, keys, within), batch.rows)
        key_filter = self.contested_keys(table, batch, within)
        candidate_changes = compare(
            key_filter.matching(self.read(table, within), table.key),
            key_filter.matching(batch.rows, table.key),
        )
        return candidate_changes.unionByName(
            compare(None, key_filter.others(batch.rows, table.key))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows whose keys are known to be new."""
        self.write(table, upsert.with_change_type(df, INSERT))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, writing only the diff. ``df`` may derive from the table itself."""
        if self.written_rows(table):
            self.write(table, upsert.compute_changes(self.read(table), df, table.key))
        else:
            self.append(table, df)

    def write(self, table: Table, changes: DataFrame) -> None:
        """Write the rows that have a non-null change type."""
        new_folders = self._write_folder(table, changes)
        self.folders[table.name] = self.folders.get(table.name, []) + new_folders
        self._written[table.name] = table

    def changes(self, table: Table) -> DataFrame:
        """Return all change rows that this transaction has written to the table."""
        return self._scan(table, self._added_folders(table)).selectExpr(
            *table.columns, CHANGE_COLUMN
        )

    def added_rows(self, table: Table) -> int:
        """Return the number of rows in ``changes``."""
        return sum(folder.row_count for folder in self._added_folders(table))

    def has_superseded(self, table: Table) -> bool:
        """Return whether ``changes`` contains an update or a delete."""
        return any(folder.superseding_bytes for folder in self._added_folders(table))

    def compact(self) -> None:
        """Compact the newest folders of each written table that exceeds ``MAX_FOLDERS``, to keep reads cheap.

        Older folders that are much larger are not rewritten.
        """
        for name, table in self._written.items():
            folders = self.folders[name]
            if len(folders) <= MAX_FOLDERS:
                continue
            start = len(folders) // 2
            while start and folders[start - 1].row_count <= sum(
                folder.row_count for folder in folders[start:]
            ):
                start -= 1
            compacted = (
                self._unsuperseded(table, folders[start:])
                if start
                else upsert.with_change_type(self.read(table), INSERT)
            )
            self.folders[name] = folders[:start] + self._write_folder(table, compacted)

    def _added_folders(self, table: Table) -> list[TableWrite]:
        base_folders = self.base.folders.get(table.name, [])
        return [
            folder
            for folder in self.folders.get(table.name, [])
            if folder not in base_folders
        ]

    def _write_folder(self, table: Table, changes: DataFrame) -> list[TableWrite]:
        """Write one folder, filling missing columns with nulls. Return its manifest entry only if it has rows."""
        write_id = (
            f"{self.version:08d}-{next(self._write_numbers):04d}-{uuid.uuid4().hex[:8]}"
        )
        input_columns = set(changes.columns)
        df = changes.filter(f"{CHANGE_COLUMN} IS NOT NULL").selectExpr(
            *[
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            ],
            CHANGE_COLUMN,
        )
        options = dict(table.write_options)
        if table.is_gathered:
            df = df.hint("rebalance", table.split_by)
        if table.sorted_by:
            df = df.sortWithinPartitions(
                *filter(None, [table.split_by, *table.sorted_by])
            )
            options["parquet.page.row.count.limit"] = str(SORTED_PAGE_ROWS)
        key_text_sql = (
            f"concat_ws('', {', '.join(f'string({key})' for key in table.key)})"
        )
        key_bytes_sql = f"IF({CHANGE_COLUMN} = '{INSERT}', 0, octet_length({key_text_sql}) + {BROADCAST_ROW_OVERHEAD_BYTES})"
        row_no_args = ", ".join(
            ["0L", "NULL", *[name for name in table.columns if name.endswith("row_no")]]
        )
        metric_exprs = {
            "key_bytes": F.expr(f"sum({key_bytes_sql})"),
            "last_row_no": F.expr(f"max(greatest({row_no_args}))"),
        }
        count_exprs = {
            name: F.expr(f"count_if({condition})")
            for name, condition in self._tallied.get(table.name, {}).items()
        }
        path = f"{self.store.root}/{table.name}/_write={write_id}"
        row_count, metrics = write_with_metrics(
            df, path, metric_exprs | count_exprs, table.split_by, options
        )
        self.tally.update({name: metrics[name] for name in count_exprs})
        return (
            [
                TableWrite(
                    write_id, row_count, metrics["key_bytes"], metrics["last_row_no"]
                )
            ]
            if row_count
            else []
        )


def _build_pushdown_filter(lookup_keys: MaterializedFrame, name: str) -> Column:
    """Build a bounded-size predicate matching every value of a column: equality checks if few, otherwise a range."""
    column = F.col(name)
    is_timestamp = dict(lookup_keys.rows.dtypes)[name] == "timestamp"
    values = lookup_keys.rows.select(
        (F.unix_micros(column) if is_timestamp else column).alias(name)
    ).dropna()

    def to_literal(value: Any) -> Column:
        return F.timestamp_micros(F.lit(value)) if is_timestamp else F.lit(value)

    distinct_values = (
        values.distinct().take(MAX_PUSHDOWN_KEYS + 1)
        if lookup_keys.row_count <= MAX_LISTED_HASHES
        else None
    )
    if distinct_values is None or len(distinct_values) > MAX_PUSHDOWN_KEYS:
        return column.isNull() | column.between(
            *map(to_literal, values.agg(F.min(name), F.max(name)).first())
        )
    predicates = [
        column.isNull(),
        *[column == to_literal(value) for (value,) in distinct_values],
    ]
    # Combine predicates pairwise to keep the expression tree shallow.
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        file_names = files.list_names(spark, f"{self.root}/{VERSIONS_FOLDER}")
        manifest_names = [name for name in file_names if name.endswith(".json")]
        self._version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version. It stays readable and unchanged while later ones are written."""
        while files.exists(self.spark, self._version_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(
            files.read_text(self.spark, self._version_path(self._version))
        )
        folders = {
            name: [TableWrite(**folder) for folder in writes]
            for name, writes in manifest["folders"].items()
        }
        return Snapshot(self, self._version, folders, manifest["marks"])

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically as one version. Nothing is committed if the block raises."""
        with Scratch(self.spark) as scratch:
            transaction = Transaction(self.snapshot(), scratch)
            yield transaction
            transaction.compact()
            folders = {
                name: [asdict(folder) for folder in writes]
                for name, writes in transaction.folders.items()
            }
            manifest = json.dumps(
                {"folders": folders, "marks": transaction.marks},
                indent=1,
                sort_keys=True,
            )
            files.publish_text(
                self.spark, self._version_path(transaction.version), manifest
            )

    def _version_path(self, version: int) -> str:
        return f"{self.root}/{VERSIONS_FOLDER}/{version:08d}.json"


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at ``root``, defaulting to a new temporary store that lasts until the application ends."""
    return Store(spark, root or scratch_path(spark, "store"))
