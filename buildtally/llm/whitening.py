"""PCA whitening of embeddings using MLlib's distributed block matrices.

The centred rows form a tall block matrix X. The scatter matrix X^T X is eigendecomposed on the driver, and the
whitened rows are X times the whitening matrix. MLlib collects all block coordinates of a product to the driver,
so X is multiplied in block groups of bounded size. Apart from those coordinates, only d x d matrices leave the
executors, where d is the embedding dimension.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from buildtally.llm.arrays import lengths_to_offsets, iter_rows, split_by_size
from buildtally.llm.vectors import Vectors, to_matrix
from buildtally.operators.frames import summarize
from buildtally.sinks.layout import save
from buildtally.workspace import unique_temp_path

COMPONENTS = 32
# Blocks are sent to the JVM as lists, at a cost that is quadratic in block size.
BLOCK_VALUES = 1 << 15
BLOCKS_PER_TASK, BLOCKS_PER_SLAB = 128, 1 << 19


class WhiteningModel(NamedTuple):
    """The `mean` to subtract, the whitening `matrix`, and each component's explained variance ratio."""

    mean: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray


class _BlockGroup(NamedTuple):
    """Blocks from consecutive partitions. `firsts` maps each partition ID to its block offset in the group."""

    table: DataFrame
    firsts: dict[int, int]
    n_blocks: int

    @property
    def tasks(self) -> int:
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        return max(
            min(self.n_blocks, parallelism), -(-self.n_blocks // BLOCKS_PER_TASK)
        )

    def coordinates(self, across: int) -> Callable[[Row], tuple[int, int]]:
        offsets = self.firsts
        return lambda block: divmod(offsets[block.part] + block.place, across)

    def refilled(self, product: BlockMatrix, across: int) -> DataFrame:
        """Replace each block's values and sums with those of the matching block in `product`."""
        partition_ids, offsets = zip(*self.firsts.items())

        def to_block_row(block: tuple[tuple[int, int], DenseMatrix]) -> tuple:
            (row, column), values = block
            block_index = row * across + column
            partition_index = bisect_right(offsets, block_index) - 1
            return (
                partition_ids[partition_index],
                block_index - offsets[partition_index],
                *_build_block_payload(values.toArray()).values(),
            )

        schema = self.table.select("part", "place", "values", "sums").schema
        payloads = self.table.sparkSession.createDataFrame(
            product.blocks.map(to_block_row), schema, verifySchema=False
        )
        return self.table.drop("values", "sums").join(payloads, ["part", "place"])


@dataclass(frozen=True)
class RowBlocks:
    """Vectors in indexed blocks of at most `height` rows, persisted to shared storage to keep the indexes stable.

    Each row of `table` is one block: its partition ID (`part`), index within that partition (`place`), `values`,
    column `sums` and passthrough columns (`carried`). Values beyond a block's own `height` are zero padding.
    `parts` is a sorted list of (partition ID, block count) pairs.
    """

    table: DataFrame
    carried: StructType
    parts: list[tuple[int, int]]
    height: int
    count: int
    dimensions: int

    @classmethod
    def of(
        cls,
        vectors: Vectors,
        keep: tuple[str, ...] = ("vec_id",),
        block_values: int = BLOCK_VALUES,
    ) -> "RowBlocks":
        """Build blocks within each partition. The `keep` columns are stored inline, so IDs may be null or duplicated."""
        dimensions = vectors.dimensions
        rows_per_block = max(1, block_values // max(1, dimensions))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_index, rows in enumerate(_rebatch(batches, rows_per_block)):
                values = to_matrix(rows["vector"], dimensions)
                passthrough = _serialise_batch(
                    pa.RecordBatch.from_struct_array(rows["kept"])
                )
                block = {
                    "part": TaskContext.get().partitionId(),
                    "place": block_index,
                    "height": len(rows),
                }
                yield pa.RecordBatch.from_pylist(
                    [{**block, "carried": passthrough, **_build_block_payload(values)}]
                )

        rows = vectors.rows.selectExpr(
            f"struct({', '.join(keep)}) AS kept", "embedding AS vector"
        )
        schema = "part bigint, place bigint, height bigint, carried binary, values binary, sums array<double>"
        table = save(
            rows.mapInArrow(build_blocks, schema),
            unique_temp_path(rows.sparkSession, "blocks"),
        )
        partition_stats = sorted(
            summarize(
                table, ["part"], blocks="count(*)", height="max(height)"
            ).collect()
        )
        height = max((stats.height for stats in partition_stats), default=0)
        return cls(
            table,
            rows.schema["kept"].dataType,
            [stats[:2] for stats in partition_stats],
            height,
            vectors.count,
            dimensions,
        )

    @cached_property
    def mean(self) -> np.ndarray:
        """The mean of all rows."""
        sums = summarize(
            self.table.selectExpr("posexplode(sums)"), ["pos"], total="sum(col)"
        )
        return np.array([total for _, total in sorted(sums.collect())]) / max(
            1, self.count
        )

    def covariance(self) -> np.ndarray:
        """Compute the population covariance matrix. No task holds more than a few blocks of the product."""
        scatter = np.zeros((self.dimensions, self.dimensions))
        for group in self._slabs():
            centred = self._matrix(group, self.mean, across=1).cache()
            # Split the inner dimension, or one task gets every block. The Python wrapper lacks `numMidDimSplits`.
            left = centred.transpose()._java_matrix_wrapper
            right = centred._java_matrix_wrapper._java_model
            scatter += (
                BlockMatrix(left.call("multiply", right, group.tasks), *scatter.shape)
                .toLocalMatrix()
                .toArray()
            )
        return scatter / max(1, self.count)

    def projected(self, mean: np.ndarray, matrix: np.ndarray) -> "RowBlocks":
        """Subtract `mean` from every row and multiply by `matrix`.

        MLlib would run a tall product with only the square root of the required task count. To retain parallelism,
        the blocks are arranged in a square grid and multiplied by a block-diagonal matrix of copies of `matrix`,
        which gives the same result.
        """
        if not self.count:
            return replace(self, dimensions=matrix.shape[1])
        if len(matrix) != self.dimensions:
            raise ValueError(
                f"the vectors have {self.dimensions} dimensions, and the matrix is for {len(matrix)}"
            )
        spark = self.table.sparkSession
        projection = _to_dense_matrix(matrix)
        path = unique_temp_path(spark, "blocks")
        for group in self._slabs():
            grid_width = isqrt(group.n_blocks)
            diagonal_rdd = spark.sparkContext.range(
                grid_width, numSlices=group.tasks
            ).map(lambda i: ((i, i), projection))
            block_diagonal = BlockMatrix(
                diagonal_rdd,
                *matrix.shape,
                grid_width * matrix.shape[0],
                grid_width * matrix.shape[1],
            )
            product = self._matrix(group, mean, grid_width).multiply(block_diagonal)
            group.refilled(product, grid_width).write.parquet(path, mode="append")
        return replace(
            self,
            table=spark.read.schema(self.table.schema).parquet(path),
            dimensions=matrix.shape[1],
        )

    def rows(self, name: str = "embedding") -> DataFrame:
        """Return one row per vector, with its passthrough columns and its components in the column `name`."""
        dimensions = self.dimensions

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for passthrough, values in zip(batch["carried"], batch["values"]):
                    rows = pa.ipc.open_stream(passthrough.as_py()).read_next_batch()
                    offsets = pa.array(
                        dimensions * np.arange(len(rows) + 1), pa.int32()
                    )
                    yield rows.append_column(
                        name, pa.ListArray.from_arrays(offsets, _values(values.as_py()))
                    )

        schema = StructType([*self.carried, StructField(name, ArrayType(DoubleType()))])
        return self.table.select("carried", "values").mapInArrow(unpack_blocks, schema)

    def _slabs(self) -> Iterator[_BlockGroup]:
        partition_ids, block_counts = np.array(self.parts, int).reshape(-1, 2).T
        for span in split_by_size(block_counts, BLOCKS_PER_SLAB):
            *offsets, n_blocks = lengths_to_offsets(block_counts[span]).tolist()
            table = self.table.filter(
                f"part BETWEEN {partition_ids[span][0]} AND {partition_ids[span][-1]}"
            )
            yield _BlockGroup(
                table, dict(zip(partition_ids[span].tolist(), offsets)), n_blocks
            )

    def _matrix(self, group: _BlockGroup, mean: np.ndarray, across: int) -> BlockMatrix:
        """Build a centred matrix `across` blocks wide. Short blocks are zero-padded, which does not affect products."""
        shape = (self.height, self.dimensions)
        get_coordinates = group.coordinates(across)

        def to_matrix_block(block: Row) -> tuple[tuple[int, int], DenseMatrix]:
            padded = np.zeros(shape)
            padded[: block.height] = _centre_block(block, mean)
            return get_coordinates(block), _to_dense_matrix(padded)

        blocks = group.table.select("part", "place", "height", "values").rdd.map(
            to_matrix_block
        )
        return BlockMatrix(
            blocks,
            *shape,
            -(-group.n_blocks // across) * self.height,
            across * self.dimensions,
        )


def fit_whitening(blocks: RowBlocks, components: int = COMPONENTS) -> WhiteningModel:
    """Fit up to `components` principal components and scale each to unit variance.

    Rows are not deduplicated. Each eigenvector is oriented so that its largest-magnitude entry is positive; the
    choice among eigenvectors of equal variance is arbitrary. Zero-variance components cannot be scaled and map
    to zero. Empty input produces no components.
    """
    covariance = blocks.covariance()
    variances, eigenvectors = np.linalg.eigh(covariance)
    variances, eigenvectors = (
        variances[::-1][:components],
        eigenvectors[:, ::-1][:, :components],
    )
    signs = np.array(
        [np.sign(max(eigenvector, key=abs)) for eigenvector in eigenvectors.T]
    )
    # Treat variances within the rounding error of the eigenvalues or the mean as zero.
    tolerance = np.finfo(float).eps * len(covariance)
    is_nonzero = variances > tolerance * covariance.trace() + tolerance**2 * np.sum(
        blocks.mean**2
    )
    scales, explained = np.zeros((2, len(variances)))
    scales[is_nonzero], explained[is_nonzero] = (
        variances[is_nonzero] ** -0.5,
        variances[is_nonzero] / covariance.trace(),
    )
    return WhiteningModel(blocks.mean, eigenvectors * signs * scales, explained)


def whiten(blocks: RowBlocks, model: WhiteningModel) -> RowBlocks:
    """Apply a whitening model, which may have been fitted on other vectors. Empty input produces empty output."""
    return blocks.projected(model.mean, model.matrix)


def identity_error(whitened: RowBlocks) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This is an independent check of the BlockMatrix results, so it sums per-task scatter matrices instead.
    """
    mean = whitened.mean
    scatter = np.zeros((whitened.dimensions, whitened.dimensions))

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_scatter = np.zeros((len(mean), len(mean)))
        for block in iter_rows(batches):
            centred = _centre_block(block, mean)
            partial_scatter += centred.T @ centred
        yield pa.record_batch(
            {
                "place": np.arange(partial_scatter.size),
                "amount": partial_scatter.ravel(),
            }
        )

    partial_sums = whitened.table.select("height", "values").mapInArrow(
        compute_partial_scatter, "place bigint, amount double"
    )
    for flat_index, total in summarize(
        partial_sums, ["place"], total="sum(amount)"
    ).collect():
        scatter.flat[flat_index] = total
    return float(
        np.abs(scatter / max(1, whitened.count) - np.eye(len(scatter))).max(initial=0)
    )


def _centre_block(block: Row | dict, mean: np.ndarray) -> np.ndarray:
    return _values(block["values"]).reshape(-1, len(mean))[: block["height"]] - mean


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly `size`. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        aligned_length = len(rows) - len(rows) % size
        yield from (rows.slice(start, size) for start in range(0, aligned_length, size))
        remainder = [rows.slice(aligned_length)] if aligned_length < len(rows) else []
    yield from remainder


def _build_block_payload(values: np.ndarray) -> dict:
    return {
        "values": _serialise_batch(pa.record_batch({"value": values.ravel()})),
        "sums": values.sum(axis=0).tolist(),
    }


def _values(serialised: bytes) -> np.ndarray:
    return pa.ipc.open_stream(serialised).read_next_batch()["value"].to_numpy()


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _to_dense_matrix(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel(order="F"))
