"""Exact search for the highest inner products, by an impact-ordered index.

Vectors are cut into blocks.  In a block, every dimension has posting
segments: the rows whose component has about the same size.  A query takes the segments of all
dimensions in descending order of their impact (the most that they can add to a
score) and adds them up.  What the segments to come can still change is
known, so rows that can't get among the best are ruled out by proof; the search
stops when few possible members are left, and scores those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 16_384
"""Vectors in a block of the index."""

QUERIES = 1_024
"""Queries that a block answers in one task."""

SCALE = 1024
LEVELS = 12
"""Segments for each sign of a dimension."""


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component x as floor(scale * x); NULL for a vector that is NULL or has a NULL or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class ImpactIndex:
    """A block of integer vectors with its posting segments."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.segments: list[tuple[int, int, int, np.ndarray, np.ndarray]] = []  # dimension, range of components, rows, components
        for dimension, column in enumerate(self.vectors.T):
            rows = np.argsort(column, kind="stable")
            low, high = int(column[rows[0]]), int(column[rows[-1]])
            edges = np.unique(np.concatenate([np.linspace(low, 0, LEVELS), np.linspace(0, high, LEVELS)]).astype(np.int64)) if low < 0 < high else np.linspace(low, high, 2 * LEVELS).astype(np.int64)
            cuts = np.unique(np.concatenate([[0], np.searchsorted(column[rows], edges[1:-1]), [len(rows)]]))
            for i, j in zip(cuts[:-1], cuts[1:]):
                part = rows[i:j]
                self.segments.append((dimension, int(column[part[0]]), int(column[part[-1]]), part, column[part]))
        self.dimensions = np.array([s[0] for s in self.segments])
        self.bounds = np.array([max(abs(s[1]), abs(s[2])) for s in self.segments])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best rows, best first, ties to the smaller id, without the query's own."""
        impact = np.abs(query[self.dimensions]) * self.bounds
        order = np.argsort(-impact, kind="stable")
        # A row meets one segment of each dimension, so the rest adds at most the largest impact left in each.
        rest = np.zeros(len(query), np.int64)
        left = np.zeros(len(order) + 1, np.int64)
        total = 0
        for place in range(len(order) - 1, -1, -1):
            segment = order[place]
            dimension, now = self.dimensions[segment], int(impact[segment])
            total += now - rest[dimension]
            rest[dimension] = now
            left[place] = total
        own = self.ids == query_id
        scores = np.zeros(len(self.ids), np.int64)
        scores[own] = np.iinfo(np.int64).min // 2
        possible = np.flatnonzero(~own)
        for place, segment in enumerate(order):
            if place % 128 == 0 and place:
                if len(possible) <= k:
                    break
                # k rows surely reach ``sure``; only rows that can reach it too are possible members.
                sure = np.partition(scores[possible], len(possible) - k)[len(possible) - k] - left[place]
                possible = possible[scores[possible] + left[place] >= sure]
                if len(possible) <= 8 * k:
                    break
            dimension, _, _, rows, components = self.segments[segment]
            scores[rows] += query[dimension] * components
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][best], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, as (query_id, rank, id, score).

    Both tables have an id and an array of integers (see :func:`whole_numbers`).  Every row is a candidate but those
    with the query's own id; fewer rows than ``k`` are all returned, and ties go to the smaller id.  Rows with a NULL id or
    vector take no part.  A query id that occurs more than once is asked once, with its smallest vector.
    A missing component counts as 0.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return table.where(F.col("id").isNotNull() & F.col("vector").isNotNull())

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = usable(vectors)
    row_blocks = _packed(rows, ROWS)
    query_blocks = _packed(asked, QUERIES)
    numbers = query_blocks.agg(F.max("block")).first()[0]
    if numbers is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    # Each block of rows goes to each block of queries: a fixed question set against all rows.
    work = row_blocks.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(numbers))))
    asked = query_blocks.select(F.col("block").alias("to"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    found = work.join(asked, "to").mapInArrow(_answers(k), "query_id long, id long, score long")
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id"))).alias("best"))
    ranked = best.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("place", "row"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("row.id").alias(id_col), (-F.col("row.order")).alias("score"))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows in numbered blocks of about ``size``: block, ids and vectors as binary arrays."""
    blocks = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        held = table["vector"].to_pylist()
        matrix = np.zeros((len(held), max(map(len, held), default=0)), np.int64)
        for row, vector in zip(matrix, held):
            row[: len(vector)] = vector
        ids = table["id"].to_numpy().astype(np.int64)
        return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([matrix.tobytes()], pa.binary())})

    numbered = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return numbered.groupBy("block").applyInArrow(pack, "block int, ids binary, vectors binary")


def _answers(k: int):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built = None
        for batch in batches:
            for row in batch.to_pylist():
                if built is None or built[0] != row["block"]:
                    ids = np.frombuffer(row["ids"], np.int64)
                    built = row["block"], ImpactIndex(ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1))
                index = built[1]
                asked = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(asked), -1)
                width = index.vectors.shape[1]
                queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
                found = [index.search(int(i), query, k) for i, query in zip(asked, queries)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, [len(f[0]) for f in found])), *(pa.array(np.concatenate([f[n] for f in found])) for n in (0, 1))],
                    ["query_id", "id", "score"],
                )

    return answer
