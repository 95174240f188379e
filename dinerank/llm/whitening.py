"""Whitening of embeddings with distributed block matrices.

Vectors become whole numbers, so that counts, sums and deviations are exact. Their centred rows are
indexed into a block matrix. Its transpose times itself is the scatter of all rows, small enough for a
local eigendecomposition. The block matrix times the whitening matrix then projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.llm.stored import stored

#: Entries become whole numbers of this fraction, moved up by OFFSET.
SCALE = 64
OFFSET = 1_000_000
#: Entries from here on are no measurements; a vector with one is left out.
LARGEST = float(1 << 45)
COMPONENTS = 32
#: Rows of a block, and row blocks that one task multiplies.
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 8

_PLACE_BITS = 33


def _whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")) + OFFSET)


def _usable(vector: Column) -> Column:
    """Not NULL, not empty, and all entries finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c)), F.lit(False))


def _numbered(table: DataFrame) -> DataFrame:
    """Rows with an index without large gaps, from the place that each was written at.

    The numbers of rows before each written part are broadcast: one row per task that wrote.
    """
    part, place = F.shiftright("at", _PLACE_BITS), F.col("at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    parts = table.groupBy(part.alias("part")).agg((F.max(place) + 1).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return table.join(F.broadcast(offsets), part == offsets["part"]).withColumn("index", F.col("before") + place)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix, as a local array.

    All row blocks add up to one block. The splits let many tasks multiply them before the products
    are added; PySpark's own `multiply` has no argument for that and would send all rows to one task.
    """
    splits = max(1, -(-matrix.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK)))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors over the roots of their eigenvalues as columns, and each one's share of the trace.

    They come by falling eigenvalue. Directions without variance have no such column.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")
    real = values[order] > max(values.max(initial=0), 0) * len(values) * np.finfo(float).eps
    order = order[real][:components]
    return vectors[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(covariance), np.finfo(float).tiny)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per vector and component: the whitened value, with figures of the vector and of the whole fit.

    Vectors that are NULL, empty or hold a NULL, infinite or NaN entry, or one of 2**45 or more, are
    left out, and so are those of another length than most (of equally many, the longer ones
    stay). Repeated rows count and return each; a NULL key is kept. A component without variance has
    no rows, so equal vectors, a single one or an empty table give none. `deviation` is exact, and
    NULL where a long can't hold it.
    """
    spark = rows.sparkSession
    given = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter(_usable(F.col("vector")))
    table = stored(given.select("id", _whole_numbers(F.col("vector")).alias("x"), F.monotonically_increasing_id().alias("at")), "vectors")
    kind = rows.schema[key].dataType.simpleString()
    nothing = spark.createDataFrame([], f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    length = table.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    if length is None:
        return nothing
    width, n = length["length"], length["n"]
    table = _numbered(table.filter(F.size("x") == width))
    sums = np.array([r["total"] for r in table.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()], object)
    # A sum as a whole mean and what is left of it, so that differences stay small and exact.
    means = F.array(*(F.struct(F.lit(int(s // n)).cast("long").alias("whole"), F.lit(int(s % n)).cast("long").alias("rest")) for s in sums))
    centred = F.zip_with("x", means, lambda x, m: (x - m["whole"]).cast("double") - m["rest"] / F.lit(float(n)))
    indexed = MLUtils.convertVectorColumnsFromML(table.select("index", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(indexed).toBlockMatrix(BLOCK_ROWS, width)

    weights, explained = whitening_matrix(_scatter(matrix) / n, components)
    count = weights.shape[1]
    if not count:
        return nothing
    block = Matrices.dense(width, count, weights.ravel(order="F").tolist())
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, count))
    whitened = BlockMatrix(projected._java_matrix_wrapper._java_model, BLOCK_ROWS, count)
    error = float(np.abs(_scatter(whitened) / n - np.eye(count)).max())

    values = whitened.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    values = spark.createDataFrame(values, "index long, whitened array<double>", verifySchema=False)
    decimal = lambda c: c.cast("decimal(19,0)")
    apart = F.zip_with("x", means, lambda x, m: decimal(x - m["whole"]) * decimal(F.lit(n)) - m["rest"])
    zero = F.lit(0).cast("decimal(38,0)")
    squares = F.aggregate(apart, zero, lambda total, d: F.try_add(total, F.try_multiply(d.try_cast("decimal(19,0)"), d.try_cast("decimal(19,0)"))).cast("decimal(38,0)"))
    each = table.select("index", "id", squares.try_cast("long").alias("deviation")).join(values, "index")
    shares = F.array(*map(F.lit, explained.tolist()))
    return each.select(F.col("id").alias(key), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        key, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")
    )
