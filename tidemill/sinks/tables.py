"""Parquet tables that are appended to, overwritten or upserted in numbered batches.

A batch is written to a staging directory and then renamed to ``batch=<id>``, or to ``version=<id>``
if it replaces earlier ones. Commits are therefore atomic, and a redelivered batch is detected by its
ID. Like Spark's own streaming checkpoints, this requires a file system with atomic renames and a
single writer per directory.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.folders import (
    VERSION,
    Folder,
    attempt_folder,
    find_latest_version,
    written_aside,
)
from tidemill.operators.ranking import latest_per_key
from tidemill.plans.parallelism import map_concurrently
from tidemill.sources.tables import read_partitions, select_fields

BATCH = "batch"
COMPACTION_RATIO = 0.1

Schema = StructType | str
MergeStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]


class AppendTable:
    """An append-only table. ``schema`` includes the ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        batch_col: str = BATCH,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._number = batch_col
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _name(self, batch_id: int) -> str:
        return f"{self._number}={batch_id}"

    def folder(self, batch_id: int) -> Folder:
        return Folder(self.spark, f"{self.path}/{self._name(batch_id)}")

    def batches(self) -> list[int]:
        return Folder(self.spark, self.path).numbered(self._number)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Write a batch and return True, or return False if it is already committed."""
        if self.folder(batch_id).exists():
            return False
        rows = select_fields(rows, self.schema)
        if self.partition_by:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        with written_aside(self.spark, self.path, self._name(batch_id)) as staging_path:
            rows.write.partitionBy(*self.partition_by).parquet(staging_path)
        return True

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch ID as the last column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = StructType(list(self.schema)).add(self._number, "long")
        return read_partitions(
            self.spark,
            self.path,
            [f"{self.path}/{self._name(i)}" for i in batch_ids],
            schema,
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return self.read_numbered(batch_ids).drop(self._number)


class SplitTables:
    """Routes rows by the value of a column to append-only tables, each with its own schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        routing_col: str,
        schemas: Mapping[str, Schema],
    ):
        self._spark = spark
        self._path = path
        self._column = F.col(routing_col)
        self.tables = {
            value: AppendTable(spark, f"{path}/{value}", schema)
            for value, schema in schemas.items()
        }

    def _stored_columns(self) -> list[Column]:
        """Return the columns of all tables, each set to null in rows whose target table lacks it."""
        tables_by_col: dict[str, list[str]] = {}
        for value, table in self.tables.items():
            for name in table.schema.names:
                tables_by_col.setdefault(name, []).append(value)
        return [
            F.when(self._column.isin(values), F.col(name)).alias(name)
            for name, values in tables_by_col.items()
        ]

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write each row to its target table in a single pass. A retry writes only to tables missing the batch."""
        pending = [
            value
            for value, table in self.tables.items()
            if not table.folder(batch_id).exists()
        ]
        if not pending:
            return
        pending_df = rows.filter(self._column.isin(pending)).select(
            *self._stored_columns(), self._column.alias("table")
        )
        with attempt_folder(self._spark, self._path) as staging_dir:
            pending_df.write.partitionBy("table").parquet(staging_dir.path)
            for value in pending:
                partition_dir = Folder(self._spark, f"{staging_dir.path}/table={value}")
                partition_dir.create()
                partition_dir.move_to(self.tables[value].folder(batch_id))

    def read(self, *values: str) -> DataFrame:
        """Return the union of the named tables (all by default)."""
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(
            union_by_name,
            (self.tables[value].read() for value in values or self.tables),
        )


class SnapshotTable:
    """A versioned table that is fully replaced on each write. Reads default to the latest version.

    Each instance retains the last ``keep`` versions it wrote so that in-flight reads can finish.
    Versions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        keep: int = 3,
    ):
        self._versions = AppendTable(spark, path, schema, partition_by, VERSION)
        self._keep = keep
        self._written: list[int] = []

    def version(self) -> int:
        """Return the latest version number, or -1 if nothing has been published."""
        return self._versions.next_batch() - 1

    def size(self) -> int:
        """Return the size of the latest version in bytes."""
        return sum(
            self._versions.folder(version).size()
            for version in self._versions.batches()[-1:]
        )

    def publish(self, rows: DataFrame, version: int | None = None) -> bool:
        """Write a version (the next by default). Return False if it or a later one already exists."""
        version = self._versions.next_batch() if version is None else version
        if version <= self.version() or not self._versions.append(rows, version):
            return False
        self._written.append(version)
        while len(self._written) > self._keep:
            self._versions.folder(self._written.pop(0)).remove()
        return True

    def read(self, version: int | None = None) -> DataFrame:
        version = self.version() if version is None else version
        return self._versions.read([version] if version >= 0 else [])


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a new version of the snapshot table at ``path`` and read it back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema, partition_by)
    table.publish(rows)
    return table.read()


def publish_all(output: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each to ``<output>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            map_concurrently(
                spark, lambda name: publish(tables[name], f"{output}/{name}"), tables
            ),
        )
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a snapshot table, inferring its schema."""
    latest_path = find_latest_version(spark, path)
    if latest_path is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return spark.read.parquet(latest_path)


def keep_latest_by(*order: str) -> MergeStrategy:
    """Return a merge strategy that keeps the row with the greatest ``order`` values for each key."""
    return lambda rows, key: latest_per_key(rows, key, order)


def add_up(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge increments by summing each value column per key."""
    value_cols = [name for name in rows.columns if name not in (*key, BATCH)]
    return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in value_cols))


last_write_wins = keep_latest_by(BATCH)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    An upsert writes only its changes, so its cost does not grow with the table. Reads merge the
    changes into the last compacted snapshot. Compaction runs every ``compact_every`` batches if the
    changes have reached ``COMPACTION_RATIO`` of the snapshot's size, which bounds write amplification.
    Unless ``keep_changes`` is set, compacted changes written by this instance are deleted at the following
    compaction. With ``order``, files are range-partitioned on those columns to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        merge: MergeStrategy = last_write_wins,
        compact_every: int = 16,
        keep_changes: bool = False,
        order: Sequence[str] = (),
    ):
        self.changes = AppendTable(spark, f"{path}/changes", schema)
        self._compacted = SnapshotTable(spark, f"{path}/compacted", schema)
        self._key = list(key)
        self._fold = merge
        self._order = list(order)
        self._compact_every = compact_every
        self._keep_changes = keep_changes
        self._written: list[int] = []

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self._order) if self._order else rows

    def _batches_after(self, version: int) -> list[int]:
        return [batch_id for batch_id in self.changes.batches() if batch_id > version]

    def _is_worth_compacting(self, version: int) -> bool:
        uncompacted_bytes = sum(
            self.changes.folder(batch_id).size()
            for batch_id in self._batches_after(version)
        )
        return uncompacted_bytes >= COMPACTION_RATIO * self._compacted.size()

    def has_applied(self, batch_id: int) -> bool:
        return (
            self.changes.folder(batch_id).exists()
            or batch_id <= self._compacted.version()
        )

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> bool:
        """Apply a batch of changes, using the next batch ID by default. Return False if it was already applied."""
        batch_id = self.changes.next_batch() if batch_id is None else batch_id
        version = self._compacted.version()
        if batch_id <= version or not self.changes.append(
            self._in_order(changes), batch_id
        ):
            return False
        if not self._keep_changes:
            self._written.append(batch_id)
        if (
            batch_id - version
        ) % self._compact_every == 0 and self._is_worth_compacting(version):
            self._compacted.publish(self._in_order(self.read()), batch_id)
            while self._written and self._written[0] <= version:
                self.changes.folder(self._written.pop(0)).remove()
        return True

    def unfolded(self) -> DataFrame:
        """Return the compacted snapshot and all later changes, unmerged and with a ``batch`` column."""
        version = self._compacted.version()
        changes = self.changes.read_numbered(self._batches_after(version))
        if version < 0:
            return changes
        return changes.unionByName(
            self._compacted.read(version).withColumn(BATCH, F.lit(version))
        )

    def read(self) -> DataFrame:
        version = self._compacted.version()
        if not self._batches_after(version):
            return self._compacted.read(version)
        return self._fold(self.unfolded(), self._key).select(*self.changes.schema.names)


def read_keyed(
    spark: SparkSession,
    path: str,
    key: Sequence[str],
    merge: MergeStrategy = last_write_wins,
) -> DataFrame:
    """Read the current state of a keyed table, inferring its schema from the latest batch."""
    batch_ids = Folder(spark, f"{path}/changes").numbered(BATCH)
    if not batch_ids:
        raise FileNotFoundError(f"nothing has been upserted at {path}")
    schema = spark.read.parquet(f"{path}/changes/{BATCH}={batch_ids[-1]}").schema
    return KeyedTable(spark, path, schema, key, merge).read()
