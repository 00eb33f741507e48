"""Persistent, incrementally updated tables backed by plain Parquet.

A table is partitioned by an expression over its key. Writes are copy-on-write: only the affected partitions
are written to a new folder, then a snapshot listing the table's current folders is committed. As a result,
writes are atomic and scale with the affected partitions, reads are plain scans, and a DataFrame stays pinned
to the version it was read at. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, percentile_approx
from pyspark.sql.types import StructType

from larder.functions.numeric import decimal_sum
from larder.sources.workspace import (
    glob_paths,
    path_exists,
    read_text,
    materialize_as_table,
    write_text,
)

_PARTITION_COL = "_part"
_SINGLE_PARTITION_EXPR = "0"
_APPENDS_PER_COMPACTION = 8
_BROADCAST_KEYS = 500_000
_MAX_FILES_PER_PARTITION = 4
_MAX_ID_RANGES = _MIN_ROWS_PER_RANGE = 1 << 16


def partition_by_period(day: str, period: str = "month") -> str:
    """Return a SQL expression that partitions a date column by day, week, month or year."""
    return (
        f"unix_date(date({day}))"
        if period == "day"
        else f"unix_date(trunc(date({day}), '{period}'))"
    )


def partition_by_hash(column: str, num_partitions: int = 16) -> str:
    """Return a hash partitioning expression, for keys with no useful ordering."""
    return f"pmod(xxhash64({column}), {num_partitions})"


def partition_by_id_range(rows: DataFrame, column: str) -> str:
    """Return a partition expression for equal-width ID ranges, sized from the count and spread of ``rows``."""
    count, quartiles = rows.agg(
        F.count(column), percentile_approx(column, [0.25, 0.75], 100)
    ).first()
    id_spacing = max(2 * (quartiles[1] - quartiles[0]) // count, 1) if count else 1
    return f"{column} div {min(id_spacing * max(count // _MAX_ID_RANGES, _MIN_ROWS_PER_RANGE), 1 << 62)}"


@dataclass
class _TableSnapshot:
    """Metadata for one table version. ``partitions`` maps each partition ID to its (folder, append count) pairs."""

    layout: str
    version: int = -1
    last_batch: int = -1
    schema: dict | None = None
    partitions: dict[str, list[tuple[str, int]]] = field(default_factory=dict)


class KeyedTable:
    """A table that supports upserts, deletes, incremental aggregation and appends, writing only affected partitions.

    Keys must not be null. A key may have several rows, which are replaced together. ``layout`` is a SQL expression
    that maps a key to its partition ID. An existing table keeps the layout it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: str = _SINGLE_PARTITION_EXPR,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._layout = layout

    def version(self) -> int:
        """Return the latest committed version, or -1 if none. Uses binary search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not path_exists(self.spark, f"{self._record(version)}.done")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing) - 1

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() >= 0

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        snapshot = self._contents()
        return self._scan(snapshot, snapshot.partitions)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the latest snapshot, pruned to the partitions that ``rows`` map to."""
        snapshot = self._contents()
        return self._scan(snapshot, _collect_partition_ids(rows, snapshot.layout))

    def look_up(self, keys_df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the join columns ``on`` (default: the table key)."""
        return self.read_around(keys_df).join(
            keys_df, list(on or self.key), "left_semi"
        )

    def replace(self, rows: DataFrame, layout: str | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        snapshot = self._contents()
        self._write(
            rows,
            _TableSnapshot(
                layout or snapshot.layout, snapshot.version, snapshot.last_batch
            ),
        )

    def merge(self, rows: DataFrame, clear: DataFrame | None = None) -> None:
        """Upsert ``rows`` by key and delete any other keys listed in ``clear``.

        Unchanged rows are already partitioned, so they are copied without a shuffle. Partitions are processed in
        groups small enough to broadcast their changed keys. A group is only rebalanced if it has too many changes
        to broadcast or has accumulated too many files.
        """
        snapshot = self._contents()
        if not snapshot.partitions:
            self._write(rows, snapshot)
            return
        changes_df = rows.withColumn("_kept", lit(True))
        if clear is not None:
            changes_df = changes_df.unionByName(
                clear.select(self.key), allowMissingColumns=True
            )
        for partition_ids, group_df, change_count in _iter_partition_groups(
            materialize_as_table(changes_df), snapshot.layout
        ):
            upserts_df = group_df.filter("_kept").drop("_kept")
            keys_df = group_df.select(self.key)
            existing_df = self._take_out(snapshot, partition_ids)
            unchanged_df = existing_df.join(
                broadcast(keys_df) if change_count <= _BROADCAST_KEYS else keys_df,
                self.key,
                "left_anti",
            )
            if change_count <= _BROADCAST_KEYS and len(
                existing_df.inputFiles()
            ) < _MAX_FILES_PER_PARTITION * len(partition_ids):
                merged_df = _rebalance_by_partition(
                    upserts_df, snapshot.layout
                ).unionByName(_add_partition_column(unchanged_df, snapshot.layout))
            else:
                merged_df = _rebalance_by_partition(
                    upserts_df.unionByName(unchanged_df), snapshot.layout
                )
            self._put(merged_df, snapshot)
        self._commit(snapshot)

    def add(
        self,
        increments_df: DataFrame,
        batch_id: int,
        agg_exprs: Sequence[Column] = (),
        is_summed: bool = False,
    ) -> None:
        """Aggregate ``increments_df`` into each key's existing row using ``agg_exprs`` (default: sums).

        Unlike an upsert, this aggregation is not idempotent, so an already committed ``batch_id`` is skipped.
        Set ``is_summed`` to skip pre-aggregation when ``increments_df`` already has one row per key.
        """
        snapshot = self._contents()
        if batch_id <= snapshot.last_batch:
            return
        agg_exprs = agg_exprs or [
            decimal_sum(name).alias(name)
            for name in increments_df.columns
            if name not in self.key
        ]
        totals_df = (
            increments_df
            if is_summed
            else increments_df.groupBy(self.key).agg(*agg_exprs)
        )
        if snapshot.partitions:
            totals_df = materialize_as_table(totals_df)
            existing_df = self._take_out(
                snapshot, _collect_partition_ids(totals_df, snapshot.layout)
            )
            totals_df = (
                totals_df.unionByName(existing_df).groupBy(self.key).agg(*agg_exprs)
            )
        snapshot.last_batch = batch_id
        self._write(totals_df, snapshot)

    def append(self, rows: DataFrame, batch_id: int, is_arranged: bool = False) -> None:
        """Append rows with new keys, unless ``batch_id`` is already committed.

        Uses tiered compaction: every eight folders in the same tier of a partition are merged into one. This keeps
        the file count low with only logarithmic write amplification. Set ``is_arranged`` to skip the shuffle when
        ``rows`` is already clustered so that each task writes only a few table partitions.
        """
        snapshot, append_counts = self._contents(), {}
        if batch_id <= snapshot.last_batch:
            return
        if any(
            len(entries) >= _APPENDS_PER_COMPACTION - 1
            for entries in snapshot.partitions.values()
        ):
            rows = materialize_as_table(rows)
            folders_to_compact = []
            tier_capacity = _APPENDS_PER_COMPACTION - 1
            for partition_id in _collect_partition_ids(rows, snapshot.layout):
                entries, append_counts[partition_id] = (
                    snapshot.partitions.get(partition_id, []),
                    1,
                )
                while [count for _, count in entries[-tier_capacity:]] == [
                    append_counts[partition_id]
                ] * tier_capacity:
                    folders_to_compact += [
                        entries.pop()[0] for _ in range(tier_capacity)
                    ]
                    append_counts[partition_id] *= _APPENDS_PER_COMPACTION
            rows = rows.unionByName(self._scan_folders(snapshot, folders_to_compact))
            is_arranged = is_arranged and not folders_to_compact
        snapshot.last_batch = batch_id
        self._put(
            (_add_partition_column if is_arranged else _rebalance_by_partition)(
                rows, snapshot.layout
            ),
            snapshot,
            append_counts,
        )
        self._commit(snapshot)

    def superseded_folders(self) -> list[str]:
        """List folders not in the latest snapshot. The table never deletes them; a retention job may, between writes."""
        active_folders = {
            folder
            for entries in self._contents().partitions.values()
            for folder, _ in entries
        }
        return [
            path
            for path in glob_paths(self.spark, f"{self.path}/rows/*/{_PARTITION_COL}=*")
            if _get_relative_folder(path) not in active_folders
        ]

    def _record(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}"

    def _contents(self) -> _TableSnapshot:
        if (version := self.version()) < 0:
            return _TableSnapshot(self._layout)
        return _TableSnapshot(
            **json.loads(read_text(self.spark, f"{self._record(version)}.json"))
        )

    def _scan(
        self, snapshot: _TableSnapshot, partition_ids: Collection[str]
    ) -> DataFrame:
        folders = [
            folder
            for partition_id in partition_ids
            for folder, _ in snapshot.partitions.get(partition_id, ())
        ]
        return self._scan_folders(snapshot, folders)

    def _scan_folders(self, snapshot: _TableSnapshot, folders: list[str]) -> DataFrame:
        if snapshot.schema is None:
            raise FileNotFoundError(f"Nothing is stored at {self.path} yet")
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        return reader.parquet(
            *(f"{self.path}/rows/{folder}" for folder in folders),
            recursiveFileLookup=True,
        )

    def _take_out(self, snapshot: _TableSnapshot, partition_ids: set[str]) -> DataFrame:
        """Read the given partitions and remove them from ``snapshot`` so that they can be rewritten."""
        affected_ids = partition_ids & snapshot.partitions.keys()
        existing_df = self._scan(snapshot, affected_ids)
        for partition_id in affected_ids:
            del snapshot.partitions[partition_id]
        return existing_df

    def _write(self, rows: DataFrame, snapshot: _TableSnapshot) -> None:
        self._put(_rebalance_by_partition(rows, snapshot.layout), snapshot)
        self._commit(snapshot)

    def _put(
        self,
        partitioned_df: DataFrame,
        snapshot: _TableSnapshot,
        append_counts: dict[str, int] | None = None,
    ) -> None:
        """Stage rows in new folders, which stay invisible to readers until ``snapshot`` is committed."""
        snapshot.schema = (
            snapshot.schema or partitioned_df.drop(_PARTITION_COL).schema.jsonValue()
        )
        output_path = (
            f"{self.path}/rows/{snapshot.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        partitioned_df.write.partitionBy(_PARTITION_COL).parquet(
            output_path, compression="zstd"
        )
        for path in glob_paths(self.spark, f"{output_path}/{_PARTITION_COL}=*"):
            partition_id = path.rpartition("=")[2]
            snapshot.partitions.setdefault(partition_id, []).append(
                (_get_relative_folder(path), (append_counts or {}).get(partition_id, 1))
            )

    def _commit(self, snapshot: _TableSnapshot) -> None:
        snapshot.version += 1
        write_text(
            self.spark,
            f"{self._record(snapshot.version)}.json",
            json.dumps(asdict(snapshot)),
        )
        write_text(self.spark, f"{self._record(snapshot.version)}.done", "")


def _add_partition_column(rows: DataFrame, layout: str) -> DataFrame:
    return rows.withColumn(_PARTITION_COL, expr(layout))


def _rebalance_by_partition(rows: DataFrame, layout: str) -> DataFrame:
    """Add the partition column and rebalance on it, to avoid small files and split skewed partitions across tasks."""
    return _add_partition_column(rows, layout).hint("rebalance", _PARTITION_COL)


def _iter_partition_groups(
    rows: DataFrame, layout: str
) -> Iterator[tuple[set[str], DataFrame, int]]:
    """Yield (partition IDs, rows, row count) per group. Only single-partition groups can exceed the broadcast limit."""
    groups: list[dict[str, int]] = []
    remaining_capacity = 0
    for partition_id, count in (
        rows.groupBy(expr(layout).alias(_PARTITION_COL))
        .count()
        .orderBy(_PARTITION_COL)
        .collect()
    ):
        if count > remaining_capacity:
            groups.append({})
            remaining_capacity = _BROADCAST_KEYS
        groups[-1][str(partition_id)] = count
        remaining_capacity -= count
    for group in groups:
        partition_filter = (
            f"coalesce(string({layout}), 'None') IN ({', '.join(map(repr, group))})"
        )
        yield set(group), rows.filter(partition_filter), sum(group.values())


def _collect_partition_ids(rows: DataFrame, layout: str) -> set[str]:
    return {
        str(partition_id)
        for (partition_id,) in rows.select(expr(layout)).distinct().collect()
    }


def _get_relative_folder(path: str) -> str:
    return "/".join(path.split("/")[-2:])
