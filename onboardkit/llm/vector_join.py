"""Near copies of embedding vectors: an epsilon grid order join.

Two vectors of the same label link when their cosine reaches a threshold. On
the unit sphere that is a Euclidean distance, epsilon. A grid of cells as wide
as epsilon is laid over the leading principal dimensions, and the vectors are
sorted by the order of their cells. The sequence is cut into intervals; two
intervals are joined only if the boxes around them are no further apart than
epsilon. Inside a task, an interval pair is halved again and again, skipping
parts that are provably distant, until small parts are compared exactly.

Equal vectors are one vector with a count. Links are counted per vector and
reduced to their components where they are found, so a dense group of ``m``
near copies never becomes ``m * m`` rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardkit.llm.components import component_roots, connected_components
from onboardkit.llm.scratch import Scratch
from onboardkit.llm.workers import frugal

MIN_COSINE = 0.98
#: Leading principal dimensions that the grid covers.
GRID_DIMENSIONS = 8
#: Vectors from which the principal directions are estimated. Any directions
#: give the same links; good ones let more intervals be skipped.
SAMPLE_VECTORS = 10_000
#: Most vectors in an interval of the sequence.
INTERVAL_VECTORS = 1024
#: Vectors in the parts that are compared without further cutting.
PART_VECTORS = 128
#: Added to distances when parts are ruled out, to be safe from rounding.
SLACK = 1e-6


def unit_rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal directions for each vector length in a bounded sample."""
    sample = vectors.select("node", "vector", "width").orderBy("node").limit(SAMPLE_VECTORS).toArrow()
    found = {}
    for width in set(sample["width"].to_pylist()):
        rows = unit_rows(sample.filter(pc.equal(sample["width"], width))["vector"], width)
        _, directions = np.linalg.eigh(rows.T @ rows)
        found[width] = np.ascontiguousarray(directions[:, ::-1][:, :GRID_DIMENSIONS])
    return found


def _project(rows: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading directions; unseen lengths use their first components."""
    known = directions.get(rows.shape[1])
    out = rows[:, :GRID_DIMENSIONS] if known is None else rows @ known
    return np.pad(out, ((0, 0), (0, GRID_DIMENSIONS - out.shape[1])))


def _boxes_apart(a: np.ndarray, b: np.ndarray) -> float:
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    return float(np.sqrt((gap * gap).sum()))


def join_intervals(a: np.ndarray, grid_a: np.ndarray, b: np.ndarray, grid_b: np.ndarray,
                   min_cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` link. Both are in grid order."""
    linked = np.zeros((len(a), len(b)), bool)
    epsilon = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if i == j or k == m or _boxes_apart(grid_a[i:j], grid_b[k:m]) > epsilon:
            continue
        if max(j - i, m - k) <= PART_VECTORS:
            linked[i:j, k:m] = a[i:j] @ b[k:m].T >= min_cosine
        elif j - i >= m - k:
            middle = (i + j) // 2
            todo += [(i, middle, k, m), (middle, j, k, m)]
        else:
            middle = (k + m) // 2
            todo += [(i, j, k, middle), (i, j, middle, m)]
    return linked


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link near copies among vectors with equal labels.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (whether it is that vector).

    Vectors of different lengths never link. A vector that is null, empty or
    zero, or has a null or non-finite component, links with nothing, nor does one
    whose label is null. Repeated rows count as vectors of their own and link. A
    row with a null id keeps it, and leads a component only if no member has an
    id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-join")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label"))
    rows = rows.withColumn("node", F.when(
        F.col("label").isNotNull() & finite & some, F.xxhash64("label", "vector")))
    unique = (rows.where("node is not null").groupBy("node")
              .agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                   F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
              .withColumn("width", F.size("vector")))
    unique = scratch.save(unique)
    directions = spark.sparkContext.broadcast(principal_directions(unique))
    epsilon = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK
    axes = range(GRID_DIMENSIONS)

    @frugal
    def locate(batches):
        for batch in batches:
            widths = batch["width"].to_numpy()
            grid = np.zeros((len(widths), GRID_DIMENSIONS))
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                grid[at] = _project(unit_rows(batch["vector"].take(pa.array(at)), int(width)), directions.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(grid[:, k]) for k in axes)],
                [*batch.schema.names, *(f"p{k}" for k in axes)])

    fields = unique.select("node", "label", "width", "copies", "vector")
    schema = T.StructType([*fields.schema.fields, *(T.StructField(f"p{k}", T.DoubleType()) for k in axes)])
    order = ["label", "width", *(F.floor(F.col(f"p{k}") / epsilon) for k in axes), "node"]
    located = fields.mapInArrow(locate, schema).repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    located = scratch.save(located.withColumn("place", place).withColumn(
        "interval", F.floor(F.col("place") / INTERVAL_VECTORS)))

    key = ["label", "width", "interval"]
    boxes = located.groupBy(*key).agg(
        *(F.min(f"p{k}").alias(f"low{k}") for k in axes), *(F.max(f"p{k}").alias(f"high{k}") for k in axes))
    cell = F.floor(F.col("low0") / epsilon), F.floor(F.col("high0") / epsilon)
    left = boxes.select("*", F.explode(F.sequence(cell[0], cell[1])).alias("cell")).alias("l")
    right = boxes.select("*", F.explode(F.sequence(cell[0] - 1, cell[1] + 1)).alias("cell")).alias("r")
    gap = sum((F.pow(F.greatest(F.col(f"l.low{k}") - F.col(f"r.high{k}"),
                                F.col(f"r.low{k}") - F.col(f"l.high{k}"), F.lit(0.0)), F.lit(2.0))
               for k in axes), F.lit(0.0))
    pairs = (left.join(right, ["label", "width", "cell"])
             .where((F.col("l.interval") <= F.col("r.interval")) & (gap <= epsilon ** 2))
             .select("label", "width", F.col("l.interval").alias("low"), F.col("r.interval").alias("high"))
             .distinct())
    sides = F.when(F.col("low") == F.col("high"), F.array(F.struct(F.col("low").alias("interval"), F.lit(0).alias("side"))))
    sides = sides.otherwise(F.array(F.struct(F.col("low").alias("interval"), F.lit(0).alias("side")),
                                    F.struct(F.col("high").alias("interval"), F.lit(1).alias("side"))))
    dealt = pairs.select("*", F.inline(sides))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        width = table["width"][0].as_py()
        nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        unit = unit_rows(table["vector"], width)
        grid = _project(unit, directions.value)
        right = table["side"].to_numpy() == 1
        linked = np.zeros((len(nodes), len(nodes)), bool)
        if right.any():
            left, right = np.flatnonzero(~right), np.flatnonzero(right)
            found = join_intervals(unit[left], grid[left], unit[right], grid[right], min_cosine)
            linked[np.ix_(left, right)] = found
            linked[np.ix_(right, left)] = found.T
        else:
            linked = join_intervals(unit, grid, unit, grid, min_cosine)
            np.fill_diagonal(linked, False)
        counts = linked @ copies.astype(np.float64)
        some = np.flatnonzero(counts)
        a = component_roots(linked)
        b = np.flatnonzero(a != np.arange(len(a)))
        a = a[b]
        return pa.table({
            "a": np.concatenate([nodes[a], nodes[some]]),
            "b": pa.array(np.concatenate([nodes[b], nodes[some]])),
            "n": np.concatenate([np.zeros(len(a), np.int64), counts[some].astype(np.int64)])})

    found = scratch.save(
        located.select("node", "copies", "vector", "place", *key).join(dealt, key)
        .groupBy("label", "width", "low", "high").applyInArrow(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    labels = connected_components(found.select("a", "b"), scratch).withColumnRenamed("label", "root")
    nodes = (unique.select("node", "copies", "first_id").join(labels, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(least, "root").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))
