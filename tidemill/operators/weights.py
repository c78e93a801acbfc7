"""Iterative processing of data blocks with one weight vector per id, as in factorisations and embeddings.

The data is packed once into blocks of bounded size, each listing the ids it references. Each pass
gives a block only the weight rows for those ids and reduces the blocks' results by id. Ids are
deduplicated within a block, so very frequent words do not cause data skew.

Small weight matrices are broadcast on each pass. Larger ones stay on the executors as shards, which
send each bundle of blocks the rows it needs and receive one result per row. Operations on sharded
weights are composed lazily into a single function until an algorithm materializes the result.
Algorithms use the :class:`Weights` interface and work with either representation.
"""

import io
import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.matrices import (
    to_contiguous_array,
    to_matrix,
    to_numpy,
    to_vectors,
)
from tidemill.operators.partials import reduce_partitions
from tidemill.plans.broadcasts import broadcast_limit
from tidemill.plans.lineage import IterationMaterializer, checkpoint, materialize
from tidemill.plans.parallelism import cores, without_adaptive_execution
from tidemill.session import move_to

ROW_SCHEMA = "id bigint, row array<double>"
SHARD_SCHEMA = "shard bigint, matrix binary"

# Weights are broadcast and collected on every pass, so the broadcast limit is divided among this many passes.
PASSES_PER_LIMIT = 12

SHARD_BYTES = 1 << 20
SHARDS_PER_TASK = 32
BUNDLE_BYTES = 32 << 20
BUNDLE_IDS = 250_000


class Block(NamedTuple):
    """Data arrays that encode words as indices into ``ids``, a sorted array of unique ids."""

    ids: np.ndarray
    arrays: Mapping[str, np.ndarray]
    number: int = 0
    part: int = 0


class Reducer(NamedTuple):
    """A binary function and its identity element, used to combine per-block results."""

    function: np.ufunc
    identity: float


SUM = Reducer(np.add, 0.0)
LOG_SUM_EXP = Reducer(np.logaddexp, -np.inf)

BlockBuilder = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]
Kernel = Callable[[Block, np.ndarray], np.ndarray]
RowKernel = Callable[[Block, np.ndarray], pa.RecordBatch]
MatrixFunction = Callable[..., np.ndarray]


class Blocks:
    """A materialized DataFrame with one serialized block per row."""

    def __init__(self, rows: DataFrame):
        self.rows, self.spark = rows, rows.sparkSession


def make_blocks(rows: DataFrame, builder: BlockBuilder) -> Blocks:
    """Convert each partition to blocks, one per output row, and checkpoint them for reuse across passes."""
    return Blocks(checkpoint(_pack(rows, builder).drop("part")))


def make_partitioned_blocks(
    rows: DataFrame, builder: BlockBuilder, count: int
) -> list[Blocks]:
    """Like :func:`make_blocks`, but partitioned by ``part`` in ``range(count)`` so each can be read separately."""
    blocks_df = materialize(_pack(rows, builder), partition_by=["part"])
    return [
        Blocks(blocks_df.filter(F.col("part") == part).drop("part"))
        for part in range(count)
    ]


def _pack(rows: DataFrame, builder: BlockBuilder) -> DataFrame:
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in builder(batches):
            buffer = io.BytesIO()
            ids = to_vectors(block.ids.astype(np.int64)[None])
            np.savez(buffer, **block.arrays)
            yield pa.record_batch(
                {"ids": ids, "arrays": [buffer.getvalue()], "part": [block.part]}
            )

    packed_df = rows.mapInArrow(
        serialize_blocks, "ids array<bigint>, arrays binary, part bigint"
    )
    return packed_df.withColumn("number", F.monotonically_increasing_id())


def _unpack_blocks(packed: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for ids, arrays, number in zip(packed["ids"], packed["arrays"], packed["number"]):
        yield Block(
            to_numpy(ids.values),
            dict(np.load(io.BytesIO(arrays.as_py()))),
            number.as_py(),
        )


def _rows(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": ids, "row": to_vectors(matrix.astype(np.float64))})


class Weights(ABC):
    """An immutable matrix with ``width`` columns and one row per zero-based id."""

    width: int

    @staticmethod
    def generate(
        spark: SparkSession, count: int, fill: MatrixFunction, widest: int
    ) -> "Weights":
        """Initialize weights with ``fill(ids)``. ``widest`` is the maximum width of any derived weights."""
        if _weights_fit_broadcast(spark, count, widest):
            return BroadcastWeights(spark, fill(np.arange(count)))
        return JoinedWeights(
            Shards(spark, count, widest),
            {},
            lambda ids, _: fill(ids),
            fill(np.arange(0)).shape[1],
        )

    @staticmethod
    def from_frame(rows: DataFrame, count: int, width: int, widest: int) -> "Weights":
        """Load weights from a DataFrame with ``id`` and ``row`` columns."""
        if _weights_fit_broadcast(rows.sparkSession, count, widest):
            return BroadcastWeights(
                rows.sparkSession, to_matrix(rows.toArrow().sort_by("id")["row"], width)
            )

        def serialize_shard(shard: pa.Table) -> pa.Table:
            matrix = to_matrix(shard.sort_by("id")["row"], width)
            return pa.table(_shard_row(shard["shard"][0].as_py(), matrix))

        shards = Shards(rows.sparkSession, count, widest)
        by_shard = rows.withColumn(
            "shard", F.col("id").cast("bigint") % shards.count
        ).groupBy("shard")
        return JoinedWeights.of(
            shards, by_shard.applyInArrow(serialize_shard, SHARD_SCHEMA), width
        )

    @abstractmethod
    def map(self, func: MatrixFunction, *others: "Weights") -> "Weights":
        """Apply a row-wise function to these weights and ``others``, which must have the same ids."""

    @abstractmethod
    def total(self, func: MatrixFunction, *others: "Weights") -> np.ndarray:
        """Compute a small array that is a sum over the rows, such as ``a.T @ b``."""

    @abstractmethod
    def sweep(
        self, blocks: Blocks, kernel: Kernel, width: int, reducer: Reducer = SUM
    ) -> "Weights":
        """Run ``kernel(block, rows)`` on each block to get ``width`` values per id, then reduce them by id."""

    @abstractmethod
    def apply(self, blocks: Blocks, kernel: RowKernel, schema: str) -> DataFrame:
        """Run ``kernel(block, rows)`` on each block and return the output as a DataFrame."""

    @abstractmethod
    def stored(self, materializer: IterationMaterializer) -> "Weights":
        """Materialize the weights, replacing those previously stored by ``materializer``."""

    @abstractmethod
    def to_frame(self) -> DataFrame:
        """Return the weights as a DataFrame with ``id`` and ``row`` columns."""


def _weights_fit_broadcast(spark: SparkSession, count: int, width: int) -> bool:
    return PASSES_PER_LIMIT * count * width * 8 <= broadcast_limit(spark)


class BroadcastWeights(Weights):
    """Weights small enough to broadcast, held in a single NumPy matrix."""

    def __init__(self, spark: SparkSession, matrix: np.ndarray):
        self._spark = spark
        self.matrix = matrix
        self.width = matrix.shape[1]

    def map(self, func, *others):
        return BroadcastWeights(self._spark, self.total(func, *others))

    def total(self, func, *others):
        return func(self.matrix, *(other.matrix for other in others))

    def sweep(self, blocks, kernel, width, reducer=SUM):
        broadcast = self._spark.sparkContext.broadcast(self.matrix)
        shape = (len(self.matrix), width)

        def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            acc = np.full(shape, reducer.identity)
            for block in (
                block for batch in batches for block in _unpack_blocks(batch)
            ):
                acc[block.ids] = reducer.function(
                    acc[block.ids], kernel(block, broadcast.value[block.ids])
                )
            return acc

        try:
            return BroadcastWeights(
                self._spark,
                reduce_partitions(blocks.rows, reduce_blocks, shape, *reducer[:2]),
            )
        finally:
            broadcast.destroy()

    def apply(self, blocks, kernel, schema):
        broadcast = self._spark.sparkContext.broadcast(self.matrix)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                kernel(block, broadcast.value[block.ids])
                for batch in batches
                for block in _unpack_blocks(batch)
            )

        return blocks.rows.mapInArrow(apply_kernel, schema)

    def stored(self, materializer):
        return self

    def to_frame(self):
        table = pa.Table.from_batches([_rows(np.arange(len(self.matrix)), self.matrix)])
        return self._spark.createDataFrame(table, ROW_SCHEMA)


def _to_bytes(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def _shard_row(shard: int, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shard": [shard], "matrix": [_to_bytes(matrix)]})


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Lazily convert rows to dicts, so that only one large row is copied at a time."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _in_order(packed: pa.Table) -> Iterator[Block]:
    """Iterate over blocks sorted by number, so that floating-point sums do not depend on shuffle order."""
    return (
        next(_unpack_blocks(packed.slice(index, 1)))
        for index in np.argsort(to_numpy(packed["number"]))
    )


def _split_by_shard(
    bundle: int, num_shards: int, ids: np.ndarray, **extra_arrays: np.ndarray
) -> pa.Table:
    """Split a bundle's ids and the aligned ``extra_arrays`` into one row per shard that holds any of the ids."""
    order = np.argsort(ids % num_shards, kind="stable")
    shard_ids, offsets = np.unique(ids[order] % num_shards, return_index=True)
    splits = np.split(order, offsets)[1:]
    arrays = {"ids": ids, **extra_arrays}
    columns = {
        name: pa.array(
            (_to_bytes(arrays[name][split]) for split in splits), pa.binary()
        )
        for name in arrays
    }
    return pa.table(
        {
            "shard": shard_ids,
            "bundle": np.full(len(shard_ids), bundle, np.int32),
            **columns,
        }
    )


class Bundles(NamedTuple):
    """Blocks grouped into ``count`` bundles, one per task. ``routes`` lists, per shard, the ids each bundle needs."""

    count: int
    blocks: DataFrame
    routes: DataFrame


class Shards:
    """Modulo partitioning of ``size`` ids into ``count`` shards, which distributes frequent ids evenly.

    A checkpoint preserves its partitioning only without adaptive query execution (AQE). All plans therefore
    start from ``numbers``, whose session disables AQE, so tables checkpointed by shard join without a shuffle.
    """

    def __init__(self, spark: SparkSession, size: int, widest: int):
        self.spark = spark
        self.size = size
        self.count = math.ceil(size * widest * 8 / SHARD_BYTES) or 1
        num_tasks = max(
            min(self.count, cores(spark)), math.ceil(self.count / SHARDS_PER_TASK)
        )
        shard_ids_df = without_adaptive_execution(
            spark.range(self.count, numPartitions=1).toDF("shard"), num_tasks
        )
        self.numbers = checkpoint(
            shard_ids_df.repartition("shard").sortWithinPartitions("shard")
        )
        self._bundles: dict[Blocks, Bundles] = {}

    def bundles(self, blocks: Blocks) -> Bundles:
        """Assign blocks to bundles once and cache the result, so that each pass shuffles weights but not blocks."""
        if blocks not in self._bundles:
            self._bundles[blocks] = self._deal(
                move_to(self.numbers.sparkSession, blocks.rows)
            )
        return self._bundles[blocks]

    def _deal(self, blocks_df: DataFrame) -> Bundles:
        partition_id = F.spark_partition_id()
        num_shards = self.count
        load = F.greatest(F.length("arrays") / BUNDLE_BYTES, F.size("ids") / BUNDLE_IDS)
        partition_stats = (
            blocks_df.groupBy(partition_id.alias("partition"))
            .agg(F.count("*"), F.sum(load))
            .collect()
        )
        counts = {index: count for index, count, _ in partition_stats}
        num_waves = math.ceil(
            sum(load for *_, load in partition_stats) / cores(self.spark)
        )
        num_bundles = min(num_waves * cores(self.spark), sum(counts.values())) or 1

        offsets = F.lit(
            list(
                accumulate(
                    (counts.get(index, 0) for index in range(max(counts, default=0))),
                    initial=0,
                )
            )
        )
        row_index = F.monotonically_increasing_id() % (1 << 33) + F.coalesce(
            F.get(offsets, partition_id), F.lit(0)
        )
        df = blocks_df.withColumn(
            "bundle", (row_index % num_bundles).cast("int")
        ).repartitionById(num_bundles, "bundle")
        bundled_df = checkpoint(df.sortWithinPartitions("bundle"))

        def build_routes(bundle: pa.Table) -> pa.Table:
            ids = np.unique(to_numpy(to_contiguous_array(bundle["ids"]).flatten()))
            return _split_by_shard(bundle["bundle"][0].as_py(), num_shards, ids)

        by_bundle = bundled_df.select("bundle", "ids").groupBy("bundle")
        ids_df = by_bundle.applyInArrow(
            build_routes, "shard bigint, bundle int, ids binary"
        ).repartition("shard")
        routes_df = ids_df.groupBy("shard").agg(
            F.collect_list(F.struct("bundle", "ids")).alias("routes")
        )
        return Bundles(
            num_bundles, bundled_df, checkpoint(routes_df.sortWithinPartitions("shard"))
        )


class JoinedWeights(Weights):
    """Sharded weights of any size. ``compute`` builds a shard's matrix from its ids and joined row of ``tables``."""

    def __init__(
        self,
        shards: Shards,
        tables: Mapping[str, DataFrame],
        compute: MatrixFunction,
        width: int,
    ):
        self.shards = shards
        self.tables = tables
        self.compute = compute
        self.width = width

    @classmethod
    def of(
        cls, shards: Shards, df: DataFrame, width: int, missing: float = 0.0
    ) -> "JoinedWeights":
        """Create weights from ``shard`` and ``matrix`` columns, filling absent shards with ``missing``."""
        column = f"matrix_{uuid.uuid4().hex}"

        def read_matrix(ids: np.ndarray, row: Mapping) -> np.ndarray:
            return (
                np.full((len(ids), width), missing)
                if row[column] is None
                else _from_bytes(row[column])
            )

        return cls(shards, {column: df.toDF("shard", column)}, read_matrix, width)

    def _rows(
        self, *extra_tables: DataFrame
    ) -> tuple[DataFrame, Callable[[Mapping], np.ndarray]]:
        """Return ``tables`` and ``extra_tables`` joined on shard, and a function that computes each row's matrix."""
        joined_df = self.shards.numbers
        size = self.shards.size
        num_shards = self.shards.count
        compute = self.compute
        for table in (*self.tables.values(), *extra_tables):
            joined_df = joined_df.join(table.hint("merge"), "shard", "left")
        return joined_df, lambda row: compute(
            np.arange(row["shard"], size, num_shards), row
        )

    def _combined(
        self, func: MatrixFunction, others: tuple
    ) -> tuple["JoinedWeights", np.ndarray]:
        """Lazily apply ``func`` to these weights and ``others``, and also return its result for empty input."""
        operands = [self, *others]
        compute_funcs = [operand.compute for operand in operands]
        tables = {
            name: table
            for operand in operands
            for name, table in operand.tables.items()
        }

        def compute(ids: np.ndarray, row: Mapping) -> np.ndarray:
            return func(*(compute_func(ids, row) for compute_func in compute_funcs))

        empty_result = np.asarray(
            func(*(np.zeros((0, operand.width)) for operand in operands))
        )
        return (
            JoinedWeights(
                self.shards, tables, compute, np.atleast_1d(empty_result).shape[-1]
            ),
            empty_result,
        )

    def map(self, func, *others):
        return self._combined(func, others)[0]

    def total(self, func, *others):
        partials, zero = self._combined(func, others)
        df, compute_partial = partials._rows()
        return reduce_partitions(
            df,
            lambda batches: sum(map(compute_partial, _iter_records(batches)), zero),
            zero.shape,
        )

    def _meet(
        self, blocks: Blocks, run: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup blocks and weights by bundle, then call ``run`` with the packed blocks, sorted ids and weights."""
        bundles = self.shards.bundles(blocks)
        num_shards = self.shards.count
        df, get_matrix = self._rows(bundles.routes)

        def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _iter_records(batches):
                matrix = get_matrix(row)
                for route in row["routes"] or ():
                    payload = _to_bytes(matrix[_from_bytes(route["ids"]) // num_shards])
                    bundle = pa.array([route["bundle"]], pa.int32())
                    yield pa.record_batch(
                        {"bundle": bundle, "ids": [route["ids"]], "matrix": [payload]}
                    )

        def process_bundle(packed: pa.Table, weights: pa.Table) -> pa.Table:
            def concat_column(name: str) -> np.ndarray:
                return np.concatenate(
                    [_from_bytes(chunk.as_py()) for chunk in weights[name]]
                )

            ids, order = np.unique(concat_column("ids"), return_index=True)
            return run(packed, ids, concat_column("matrix")[order])

        routed = df.mapInArrow(
            scatter, "bundle int, ids binary, matrix binary"
        ).repartitionById(bundles.count, "bundle")
        return (
            bundles.blocks.groupBy("bundle")
            .cogroup(routed.groupBy("bundle"))
            .applyInArrow(process_bundle, schema)
        )

    def sweep(self, blocks, kernel, width, reducer=SUM):
        size = self.shards.size
        num_shards = self.shards.count

        def reduce_bundle(
            packed: pa.Table, ids: np.ndarray, rows: np.ndarray
        ) -> pa.Table:
            acc = np.full((len(ids), width), reducer.identity)
            for block in _in_order(packed):
                indices = np.searchsorted(ids, block.ids)
                acc[indices] = reducer.function(
                    acc[indices], kernel(block, rows[indices])
                )
            return _split_by_shard(
                packed["bundle"][0].as_py(), num_shards, ids, matrix=acc
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, partials in groupby(_iter_records(batches), itemgetter("shard")):
                acc = np.full(
                    (len(range(shard, size, num_shards)), width), reducer.identity
                )
                for partial in partials:
                    indices = _from_bytes(partial["ids"]) // num_shards
                    acc[indices] = reducer.function(
                        acc[indices], _from_bytes(partial["matrix"])
                    )
                yield _shard_row(shard, acc)

        partials_df = self._meet(
            blocks, reduce_bundle, "shard bigint, bundle int, ids binary, matrix binary"
        )
        sorted_df = partials_df.repartition("shard").sortWithinPartitions(
            "shard", "bundle"
        )
        return self.of(
            self.shards,
            sorted_df.mapInArrow(merge_partials, SHARD_SCHEMA),
            width,
            reducer.identity,
        )

    def apply(self, blocks, kernel, schema):
        def apply_kernel(
            packed: pa.Table, ids: np.ndarray, rows: np.ndarray
        ) -> pa.Table:
            batches = [
                kernel(block, rows[np.searchsorted(ids, block.ids)])
                for block in _in_order(packed)
            ]
            return pa.Table.from_batches(batches)

        return move_to(self.shards.spark, self._meet(blocks, apply_kernel, schema))

    def stored(self, materializer):
        df, get_matrix = self._rows()

        def serialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _shard_row(row["shard"], get_matrix(row))
                for row in _iter_records(batches)
            )

        sharded_df = (
            df.mapInArrow(serialize_shards, SHARD_SCHEMA)
            .repartition("shard")
            .sortWithinPartitions("shard")
        )
        return self.of(
            self.shards, materializer.advance_in_place(sharded_df), self.width
        )

    def to_frame(self):
        (df, get_matrix), size, num_shards = (
            self._rows(),
            self.shards.size,
            self.shards.count,
        )

        def explode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _rows(np.arange(row["shard"], size, num_shards), get_matrix(row))
                for row in _iter_records(batches)
            )

        return move_to(self.shards.spark, df.mapInArrow(explode_shards, ROW_SCHEMA))
