"""Approximate nearest neighbours through a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm.tables import stored

#: Rows or queries that one group compares at most, about.
GROUP_ROWS = 20_000
#: Sample rows that the search is tried on, and those that first bound each query's distances.
TRIED, PROBES = 100, 2000


class Forest(NamedTuple):
    """``normals[tree]`` has a direction for each level, all at right angles; ``cuts[tree][level]`` a threshold for each node of it."""

    normals: np.ndarray
    cuts: list[list[np.ndarray]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.zeros((len(self.cuts), len(vectors)), np.int32)
        for tree, cuts in enumerate(self.cuts):
            for level, cut in enumerate(cuts):
                above = vectors @ self.normals[tree][:, level] > cut[found[tree]]
                found[tree] = found[tree] * 2 + above
        return found

    def nearest_leaves(self, vector: np.ndarray, visits: int, reach: float = float("inf")) -> list[tuple[int, int]]:
        """The ``visits`` leaves, of all trees together, that lie nearest to ``vector``, or all within ``reach`` if fewer.

        One queue holds the branches not taken so far in any tree, ordered by
        the squared distance to the planes in between.  As the planes of a tree
        are at right angles, no row of a branch is nearer than that.
        """
        sides = [vector @ normals for normals in self.normals]
        queue = [(0.0, tree, 0, 0) for tree in range(len(self.cuts))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < visits:
            away, tree, level, node = heappop(queue)
            if away > reach:
                break
            for depth in range(level, len(self.cuts[tree])):
                margin = sides[tree][depth] - self.cuts[tree][depth][node]
                node = node * 2 + int(margin > 0)
                heappush(queue, (away + margin * margin, tree, depth + 1, node ^ 1))
            found.append((tree, node))
        return found


def fit_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 7) -> Forest:
    """Trees whose nodes halve the sample along random directions; no deeper than vectors have components."""
    random, cuts = np.random.default_rng(seed), []
    depth = min(depth, sample.shape[1])
    normals = np.linalg.qr(random.standard_normal((trees, sample.shape[1], max(1, depth))))[0]
    for tree in range(trees):
        node, levels = np.zeros(len(sample), int), []
        for level in range(depth):
            side = sample @ normals[tree][:, level]
            cut = np.array([np.median(side[node == n]) if (node == n).any() else 0.0 for n in range(1 << level)])
            node = node * 2 + (side > cut[node])
            levels.append(cut)
        cuts.append(levels)
    return Forest(normals, cuts)


def visits_needed(forest: Forest, sample: np.ndarray, k: int, recall: float) -> int | None:
    """How many leaves a search must visit to find a share ``recall`` of the ``k`` nearest, as tried on rows of the sample.

    None if these leaves hold over half of as many rows as there are, so that
    the forest saves too little.  Neighbours in a sample are farther away than
    those among all rows, so that a search of all rows finds more.
    """
    leaves, positions, held = forest.leaves(sample), [], []
    sizes = [np.bincount(found, minlength=1 << len(cuts)) for found, cuts in zip(leaves, forest.cuts)]
    for own in range(min(TRIED, len(sample))):
        near = sample @ sample[own]
        near[own] = -np.inf
        order = forest.nearest_leaves(sample[own], sum(map(len, sizes)))
        place = {cell: at for at, cell in enumerate(order)}
        nearest = np.argsort(-near)[: min(k, len(sample) - 1)]
        positions += [min(place[tree, leaves[tree][row]] for tree in range(len(leaves))) for row in nearest]
        held.append(np.cumsum([sizes[tree][leaf] for tree, leaf in order]))
    if not positions:
        return None
    visits = int(np.sort(positions)[ceil(recall * len(positions)) - 1]) + 1
    return visits if np.mean([rows[visits - 1] for rows in held]) <= len(sample) / 2 else None


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    if isinstance(column, pa.Array):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
    return np.stack(column.to_numpy()).astype(np.float64)


def _best_in_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of a cell for each query, by exact cosine, ties to the smaller id."""
    out = []
    if len(queries) and len(rows):
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
        sizes, units = np.sqrt((vectors * vectors).sum(axis=1)), _unit(vectors)
        asked, wanted = queries["id"].to_numpy(), _matrix(queries["vector"])
        for at in range(0, len(asked), 256):
            for own, query, near in zip(asked[at : at + 256], wanted[at : at + 256], _unit(wanted[at : at + 256]) @ units.T):
                near[ids == own] = -np.inf
                least = np.partition(near, -k)[-k] if len(near) > k else -2.0
                # the matrix product may differ in its last digits from row to row, so near ties are all measured again
                close = np.flatnonzero(near >= max(least, -2.0) - 1e-9)
                score = (vectors[close] * query).sum(axis=1) / (sizes[close] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[close], -score))[:k]
                out.append(pd.DataFrame({"query_id": own, "id": ids[close][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    trees: int = 8,
    leaf_rows: int = 1000,
    recall: float = 0.95,
    sample_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows nearest to each query row, found among all other rows.

    Nearness is the cosine of the vectors as given, in double precision; ties
    go to the smaller id.  The trees are fitted on about ``sample_rows`` rows and
    every row is put into a leaf of each, ``leaf_rows`` a leaf on average but at
    least a two-thousandth of all rows.  A query visits the nearest leaves, as
    many as find a share ``recall`` of the neighbours of sample rows.  In vectors
    without any structure these would hold most rows, many of them several
    times.  One tree with large leaves then serves all queries, and each visits
    every leaf that can hold one of its neighbours, so that none is missed.

    Vectors that are null, zero, of unusual length, or hold null or non-finite
    components take no part, nor do rows with a null id.  Of rows that repeat an
    id with the same vector one counts.  With fewer than ``k`` other rows, all are
    returned; with none, the query has no rows.

    A leaf with far more rows or queries than usual, such as one that holds
    many copies of a vector, is compared in several groups.
    """
    usable = stored(
        vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")),
        "vectors",
    )
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"query_id {kind}, id {kind}, score double"
    count, width = usable.agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    if not count:
        return usable.sparkSession.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    usable = usable.where(F.size("vector") == width)
    every = max(1, ceil(count / sample_rows))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).dropDuplicates(["id"]).select("vector").toPandas()["vector"]
    units = _unit(_matrix(sample)) if len(sample) else np.ones((1, width)) / width**0.5
    depth = ceil(log2(max(1, min(count / leaf_rows, len(units) / 10))))
    forest = fit_forest(units, trees, depth)
    visits = visits_needed(forest, units, k, recall) if depth else None
    if visits is None:
        forest = fit_forest(units, 1, ceil(log2(max(1, min(count / GROUP_ROWS, len(units) / 10)))))
        visits = 1 << len(forest.cuts[0])
    probes = units[:PROBES]

    def reaches(asked: np.ndarray) -> np.ndarray:
        """The squared distance within which each query has ``k`` other rows for sure."""
        if len(probes) <= k:
            return np.full(len(asked), np.inf)
        # the query itself may be among the probes
        return 2 - 2 * np.partition(asked @ probes.T, -k - 1)[:, -k - 1] + 1e-9

    def place(batches: Iterator[pa.RecordBatch], asking: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                units = _unit(_matrix(part.column(1)))
                if asking:
                    near = (forest.nearest_leaves(unit, visits, reach) for unit, reach in zip(units, reaches(units)))
                    cells = [(n, *cell) for n, leaves in enumerate(near) for cell in leaves]
                    row, tree, leaf = np.array(cells).T
                else:
                    leaf = forest.leaves(units)
                    tree, row = (x.ravel() for x in np.indices(leaf.shape))
                columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(tree, pa.int32()), pa.array(leaf.ravel(), pa.int32())], ["id", "vector", "tree", "leaf"])

    placed = f"id {kind}, vector array<double>, tree int, leaf int"
    rows = usable.select("id", "vector").mapInArrow(lambda b: place(b, False), placed)
    queries = usable.where("asks").select("id", "vector").mapInArrow(lambda b: place(b, True), placed)
    load = rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("row_parts"))
    asked = queries.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("query_parts"))
    # one row for each leaf that is searched; their number is set by the depth
    parts = F.broadcast(stored(load.join(asked, ["tree", "leaf"]), "leaf-loads"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own[:-1])
        return side.join(parts, ["tree", "leaf"]).select(
            "id", "vector", "tree", "leaf", part, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[:-1])
        )

    cell = ["tree", "leaf", "row_part", "query_part"]
    found = (
        dealt(queries, "query_parts", "row_parts").groupBy(*cell)
        .cogroup(dealt(rows, "row_parts", "query_parts").groupBy(*cell))
        .applyInPandas(lambda q, r: _best_in_cell(q, r, k), schema)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
