"""Exact top-k search by inner product, as a join over Voronoi cells.

All vectors are grouped by their nearest pivot. From each cell's radius and size, and from the
pivots' own scores, every group of queries gets a score that its k-th best result can't fall
below. A vector is sent to a group only if the triangle inequality lets it reach that score
there; the rest can't be among the results. Cells of queries that need much the same vectors
are one group. Each group is then solved by itself, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import stored

#: At most so many pivots; up to there a quarter of the root of the number of vectors.
MOST_PIVOTS = 512
#: Vectors and queries that one task compares, about; groups of more are split.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 14, 1 << 12


def unpack(packed: pa.ChunkedArray | pa.Array | pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of a matrix."""
    values = packed.to_pylist() if hasattr(packed, "to_pylist") else packed
    return np.frombuffer(b"".join(values), "<f8").reshape(-1, width)


def whole_vectors(vectors: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down. Rows without an id, or with a null or non-finite component, are left out."""
    x = F.col(vector_column).cast("array<double>")
    unfit = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & ~F.exists(x, unfit))
            .select(F.col(id_column).alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")))


def joined_cells(needed: np.ndarray, size: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """A group number for each cell of queries, so that a vector is sent once to all cells of a group.

    ``needed`` tells which cells of vectors a cell of queries may need, ``size`` how many vectors
    those hold, and ``asked`` how many queries it holds. Cells are joined up to a block of queries
    while they share at least half of the vectors that they need together.
    """
    group, cells, queries = np.zeros(len(needed), np.int32), [], []
    for i in np.argsort(-asked, kind="stable"):
        for at, held in enumerate(cells):
            if queries[at] + asked[i] <= BLOCK_QUERIES and 2 * size[held & needed[i]].sum() >= size[held | needed[i]].sum():
                break
        else:
            at = len(cells)
            cells.append(np.zeros_like(needed[i]))
            queries.append(0)
        group[i], cells[at], queries[at] = at, cells[at] | needed[i], queries[at] + asked[i]
    return group


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_column: str = "vec_id",
               vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other vectors.

    ``is_query`` picks the queries by ``vec_id``. Ties go to the smaller id; a query with fewer
    candidates gets them all. Scores are whole numbers and exact below 2**53. Missing components of
    shorter vectors count as zero. Rows that share an id are one another's own and not compared; they
    ask once and are found once, with the highest score among them.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, id_column, vector_column)
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, 1)
    few = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(int(min(MOST_PIVOTS, max(4, n ** 0.5 / 4)))).collect()
    few = list({row["vec_id"]: row for row in few}.values())
    pivots = np.zeros((len(few), width))
    for i, row in enumerate(few):
        pivots[i, :len(row["v"])] = row["v"]
    pivot_ids = np.array([row["vec_id"] for row in few], np.int64)
    if not len(few):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector, padded and packed, with its nearest pivot and the distance to it."""
        for batch in batches:
            own = np.zeros((len(batch), width))
            for i, v in enumerate(batch.column(1).to_pylist()):
                own[i, :len(v)] = v
            square = (own ** 2).sum(1)[:, None] - 2 * own @ pivots.T + (pivots ** 2).sum(1)
            cell = square.argmin(1)
            far = np.sqrt(((own - pivots[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in own], pa.binary()),
                                              pa.array(cell.astype(np.int32)), pa.array(far), batch.column(2)],
                                             ["vec_id", "v", "cell", "far", "asks"])

    placed = stored(rows.select(F.col("vec_id").cast("long"), "v", F.coalesce(is_query, F.lit(False)).alias("asks"))
                    .mapInArrow(assign, "vec_id long, v binary, cell int, far double, asks boolean"), "cells")
    size, radius = np.zeros(len(few)), np.zeros(len(few))
    # An id counts in one cell only, so that k results to beat are k different ones.
    ids = placed.groupBy("vec_id").agg(F.min("cell").alias("cell"))
    for row in ids.groupBy("cell").agg(F.count("*").alias("n")).collect():
        size[row["cell"]] = row["n"]
    for row in placed.groupBy("cell").agg(F.max("far").alias("far")).collect():
        radius[row["cell"]] = row["far"]

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By query cell: the highest score with each pivot, the longest query, and the least k-th score."""
        for batch in batches:
            own, ids, cells = unpack(batch.column(0), width), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            scores, length = own @ pivots.T, np.sqrt((own ** 2).sum(1))
            # The k-th best pivot is a result to beat, and so is the cell that completes k vectors, one more than k for the query itself.
            others = np.sort(np.where(pivot_ids == ids[:, None], -np.inf, scores), 1)
            least = others[:, -k] if len(few) >= k else np.full(len(own), -np.inf)
            low = np.where(size > 0, scores - length[:, None] * radius, -np.inf)
            order = np.argsort(-low, 1)
            enough = np.cumsum(size[order], 1) > k
            at = np.take_along_axis(order, enough.argmax(1)[:, None], 1)
            least = np.maximum(least, np.where(enough.any(1), np.take_along_axis(low, at, 1)[:, 0], -np.inf))
            for cell in np.unique(cells):
                here = cells == cell
                yield pa.RecordBatch.from_pydict({"cell": pa.array([cell], pa.int32()), "best": [scores[here].max(0).tolist()],
                                                  "length": [length[here].max()], "least": [least[here].min()], "asked": [int(here.sum())]})

    best = [F.max(F.col("best")[i]).alias(f"b{i}") for i in range(len(few))]
    bounds = (placed.where("asks").select("v", "vec_id", "cell")
              .mapInArrow(bound, "cell int, best array<double>, length double, least double, asked long")
              .groupBy("cell").agg(F.max("length").alias("length"), F.min("least").alias("least"), F.sum("asked").alias("asked"),
                                   F.array(*best).alias("best")).collect())
    if not bounds:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest, least = np.array([row["length"] for row in bounds]), np.array([row["least"] for row in bounds])
    reach, asked_of = np.array([row["best"] for row in bounds]), np.array([row["asked"] for row in bounds])
    # A little is allowed for rounding; scores are whole numbers.
    needed = reach + radius * longest[:, None] + 0.5 >= least[:, None]
    group_of = joined_cells(needed, size, asked_of)
    order = np.argsort(group_of, kind="stable")
    starts = np.searchsorted(group_of[order], np.arange(group_of.max() + 1))
    # Each group is split by its own queries and by the vectors that its cells may need.
    turns = -(-np.add.reduceat(asked_of[order], starts) // BLOCK_QUERIES)
    may_need = np.logical_or.reduceat(needed[order], starts) @ size
    parts = np.maximum(1, np.ceil(may_need / BLOCK_VECTORS)).astype(int)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every group of queries where it may be among the results."""
        for batch in batches:
            cell, far = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            reached = reach[:, cell].T + far[:, None] * longest + 0.5 >= least
            row, group = np.nonzero(np.logical_or.reduceat(reached[:, order], starts, 1))
            yield pa.RecordBatch.from_arrays([*batch.select([0, 1]).take(pa.array(row)).columns, pa.array(group.astype(np.int32))],
                                             ["vec_id", "v", "group"])

    def solve(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(given):
            given = given.sort_values("vec_id")
            data = unpack(given["v"], width)
            ids, first = np.unique(given["vec_id"].to_numpy(), return_index=True)
            for at in range(0, len(asked), 256):
                some = asked.iloc[at:at + 256]
                scores = unpack(some["v"], width) @ data.T
                if len(ids) < len(data):
                    scores = np.maximum.reduceat(scores, first, 1)
                own = some["vec_id"].to_numpy()
                scores[own[:, None] == ids] = -np.inf
                few = min(k, len(ids))
                last = -np.partition(-scores, few - 1, 1)[:, few - 1]
                for query, line, floor in zip(own, scores, last):
                    # Of those that tie for the last place, the smallest ids.
                    above, ties = np.flatnonzero(line > floor), np.flatnonzero(line == floor)
                    take = np.append(above, ties[:few - len(above)])
                    take = take[line[take] > -np.inf]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[take], "score": line[take].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    queries = placed.where("asks")
    n_asked, n_ids = queries.agg(F.count("*"), F.count_distinct("vec_id")).first()
    if n_ids < n_asked:
        queries = queries.dropDuplicates(["vec_id", "v"])
    listed = lambda counts, at: F.get(F.array(*[F.lit(int(count)) for count in counts]), at)
    spread = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), count).cast("int")
    group_by_cell = np.zeros(len(few), np.int32)
    group_by_cell[[row["cell"] for row in bounds]] = group_of
    group = F.col("group")
    asked = (queries.withColumn("group", listed(group_by_cell, F.col("cell")))
             .select("vec_id", "v", "group", block(listed(turns, group)).alias("turn"), spread(listed(parts, group)).alias("part")))
    given = (placed.mapInArrow(replicate, "vec_id long, v binary, group int")
             .select("vec_id", "v", "group", block(listed(parts, group)).alias("part"), spread(listed(turns, group)).alias("turn")))
    keys = ["group", "part", "turn"]
    found = asked.groupBy(*keys).cogroup(given.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    if n_ids < n_asked:
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
