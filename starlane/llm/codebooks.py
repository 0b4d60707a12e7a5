"""Compress vectors into short codes: one small codebook for each part of a vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from starlane.llm.tables import stored, without

#: Integers beyond this could overflow a squared distance.
LARGEST = 1 << 27


def distinct_parts(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(values, counts, place)``: the distinct rows of ``part`` in lexicographic order, and where each row went."""
    order = np.lexsort(part.T[::-1])
    ordered = part[order]
    new = np.concatenate(([True], (ordered[1:] != ordered[:-1]).any(axis=1)))
    place = np.empty(len(part), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.diff(np.append(np.flatnonzero(new), len(part))), place


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(entry, squared distance)`` of the nearest codebook entry for each row of ``values``; ties go to the first.

    Rows in lexicographic order are the leaves of a trie, in the order of a
    depth-first walk.  Every node has the distances of its prefix to all
    entries: its parent's plus those of its own dimension.  They are computed
    once for all the leaves below, one level of the whole run of leaves at a time.
    """
    new = np.zeros(len(values), bool)
    new[:1] = True
    parent, away = np.zeros(len(values), np.int64), np.zeros((1, len(entries)), np.int64)
    for column, entry in zip(values.T, entries.T):
        new[1:] |= column[1:] != column[:-1]
        nodes = np.flatnonzero(new)
        gap = column[nodes, None] - entry
        away = away[parent[nodes]] + gap * gap
        parent = np.cumsum(new) - 1
    best = away.argmin(axis=1)
    return best[parent], away[np.arange(len(away)), best][parent]


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors without nulls as a matrix of ``floor(scale * x)``."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // scale} of zero")
    return values.astype(np.int64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, parts: int, vector_col: str) -> tuple[DataFrame, int]:
    """``vectors`` that can be compressed, and their length.

    Null ones, those with null or non-finite components, and those that are
    not as long as most are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.coalesce(finite & (F.size(vector_col) > 0), F.lit(False)))
    width = usable.agg(F.mode(F.size(vector_col), True)).first()[0] or 0
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    return usable.where(F.size(vector_col) == width), width


def fit_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Integer codebooks of shape ``(parts, entries, components)``, learned from all usable vectors.

    Components are taken as ``floor(scale * x)``.  The codebooks start as the
    parts of the vectors with the smallest ids.  In each round every part goes
    to its nearest entry, and each entry becomes the floor of its parts' mean;
    an entry without parts stays.  Fewer vectors than ``entries`` give as many
    entries as there are vectors; none give empty codebooks.

    Tasks sort the parts of their own rows once, before the first round, and
    count equal ones.  Each round returns one sum for each entry and task.
    """
    usable, width = usable_vectors(vectors, parts, vector_col)
    if not width:
        return np.zeros((parts, 0, 0), np.int64)
    first = usable.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(entries).toArrow()[vector_col].combine_chunks()
    codebooks = _integers(first, scale).reshape(len(first), parts, -1).swapaxes(0, 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for n, part in enumerate(np.split(_integers(batch[vector_col], scale), parts, axis=1)):
                values, counts, _ = distinct_parts(part)
                leaves = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel(), pa.int32()), values.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), n), pa.int32()), leaves, pa.array(counts)], ["part", "leaf", "copies"])

    leaves = stored(usable.select(vector_col).mapInArrow(cut, "part int, leaf array<int>, copies long"), "vector-parts")
    for _ in range(rounds):
        for part, entry, copies, *sums in _entry_sums(leaves, codebooks).collect():
            codebooks[part, entry] = [total // copies for total in sums]
    return codebooks


def _entry_sums(leaves: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``(part, entry, copies, sums...)`` of the parts that are nearest to each entry."""
    parts, entries, width = codebooks.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            values = batch["leaf"].flatten().to_numpy().astype(np.int64).reshape(-1, width)
            owner, copies = batch["part"].to_numpy(), batch["copies"].to_numpy()
            for part in np.unique(owner):
                own = owner == part
                best, _ = nearest_entries(values[own], codebooks[part])
                weighted = np.column_stack((np.ones(own.sum(), np.int64), values[own])) * copies[own, None]
                sums[part] += (best == np.arange(entries)[:, None]).astype(np.int64) @ weighted
        part, entry = np.nonzero(sums[:, :, 0])
        columns = [part.astype(np.int32), entry.astype(np.int32), *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    names = ["part", "entry", "copies", *(f"sum{n}" for n in range(width))]
    tallied = leaves.mapInArrow(tally, "part int, entry int, " + ", ".join(f"{name} long" for name in names[2:]))
    return tallied.groupBy("part", "entry").agg(*[F.sum(name) for name in names[2:]])


def encode(vectors: DataFrame, codebooks: np.ndarray, scale: int = 4096, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with ``codes``, the nearest entry for each part, and ``error``.

    ``error`` is the squared distance, in integers, between a vector and what
    its codes stand for.  Columns of these names are replaced.  Repeated rows
    each get their code.
    """
    parts = len(codebooks)
    usable, _ = usable_vectors(without(vectors, "codes", "error"), parts, vector_col)
    rows = usable.select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes, error = np.empty((len(batch), parts), np.int32), np.zeros(len(batch), np.int64)
            for n, part in enumerate(np.split(_integers(batch["vector"], scale), parts, axis=1)):
                values, _, place = distinct_parts(part)
                best, away = nearest_entries(values, codebooks[n])
                codes[:, n] = best[place]
                error += away[place]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["row"], lists, pa.array(error)], ["row", "codes", "error"])

    coded = rows.mapInArrow(code, rows.select("row").schema.add("codes", ArrayType(IntegerType())).add("error", "long"))
    return coded.select("row.*", "codes", "error")


def decoded(codes: Column, codebooks: np.ndarray, scale: int = 4096) -> Column:
    """The vector that ``codes`` stand for."""
    books = F.lit((codebooks / scale).tolist())
    return F.flatten(F.transform(codes, lambda code, part: F.get(F.get(books, part), code)))
