"""Near-duplicate documents by the distance between 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.components import connected_components
from starlane.llm.tables import stored

BITS = 64
#: Rows and columns of fingerprints that are compared at a time.
TILE = 512


def fingerprint(text: bytes | None, words_per_shingle: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text.

    A-Z is lower-cased, words end at ASCII white space, and every run of
    ``words_per_shingle`` words is hashed (XXH64, seed 42), repeats included;
    a shorter text is one shingle.  A bit is set if more than half of the
    hashes have it.  No words, or a null text, give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate(map(len, words), lambda at, n: at + n + 1, initial=0))
    width = min(words_per_shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, starts[width:])),
        dtype=">u8",
        count=len(words) - width + 1,
    )
    totals = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS)
        # 255 rows are the most that a byte can count
        totals += np.add.reduceat(bits, np.arange(0, len(bits), 255), dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(totals * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every document, the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], [id_col, "fingerprint"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(scan, f"`{id_col}` {kind}, fingerprint long")


def _join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of rows ``i`` and ``j``, pair by pair; a group's label is its first row."""
    while (labels[i] != labels[j]).any():
        a, b = labels[i], labels[j]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def group_labels(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first row that a chain of links leads to.

    Bit planes are stored vertically: one machine word holds the same bit of
    64 fingerprints.  Each plane is compared with a tile of fingerprints and
    added to bitwise counters by carry-save steps.  The counters start so that
    difference ``radius + 1`` carries out of the last one.  A tile is left as
    soon as all of its pairs have carried.
    """
    n = len(values)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(n, BITS)
    planes = np.ascontiguousarray(np.packbits(np.pad(bits, ((0, -n % BITS), (0, 0))).T, axis=1)).view(np.uint64)
    flips = np.where(bits.T, ~np.uint64(0), np.uint64(0))
    counters = max(1, radius.bit_length())
    start = (1 << counters) - 1 - radius
    labels, words = np.arange(n), TILE // BITS
    for row in range(0, n, TILE):
        own = flips[:, row : row + TILE, None]
        for col in range(row // BITS, planes.shape[1], words):
            part = planes[:, None, col : col + words]
            shape = (own.shape[1], part.shape[2])
            count = [np.full(shape, ~np.uint64(0) if start >> c & 1 else np.uint64(0)) for c in range(counters)]
            far = np.zeros(shape, np.uint64)
            for bit in range(BITS):
                carry = part[bit] ^ own[bit]
                for c in count:
                    both = c & carry
                    c ^= carry
                    carry = both
                far |= carry
                if bit % 8 == 7 and (far == ~np.uint64(0)).all():
                    break
            else:
                i, j = np.nonzero(np.unpackbits((~far).view(np.uint8), axis=1))
                i, j = i + row, j + col * BITS
                near = (j < n) & (i < j)
                _join_labels(labels, i[near], j[near])
    return labels


def _bucket_masks(rows: int, radius: int, bucket_rows: int) -> tuple[list[int], int]:
    """Bit masks and a number of buckets such that two fingerprints within
    ``radius`` agree under at least one mask.

    The 64 bits are cut into ``radius + k`` parts.  At most ``radius`` parts can
    differ, so some ``k`` parts are equal.  ``k`` is the smallest that leaves
    about ``bucket_rows`` rows a bucket.
    """
    want = max(0, ceil(log2(max(1, rows) / bucket_rows)))
    if not want:
        return [0], 1
    k = 1
    while k * (BITS // (radius + k)) < want and radius + k < BITS // 2:
        k += 1
    cuts = [round(x * BITS / (radius + k)) for x in range(radius + k + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, k)], 1 << want


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(values: DataFrame, radius: int, bucket_rows: int = 4096) -> DataFrame:
    """``(src, dst)`` links that join all of ``values(node, fingerprint)`` whose
    fingerprints differ in at most ``radius`` bits, directly or by a chain.

    Fingerprints must be distinct and not null.  Every pair within the radius
    meets in some bucket.  A bucket far above its expected size is cut into
    chunks, and each pair of chunks becomes a group of its own, so no task
    gets more than a few times ``bucket_rows`` rows.  A group returns a link
    for each row at most, never all of its pairs.
    """
    masks, buckets = _bucket_masks(values.count(), radius, bucket_rows)

    def key(n: int, mask: int) -> Column:
        part = F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))))
        return F.struct(F.lit(n).alias("mask"), F.pmod(part, F.lit(buckets)).alias("bucket"))

    keyed = values.select("node", "fingerprint", F.inline(F.array(*[key(n, m) for n, m in enumerate(masks)])))
    limit = 2 * bucket_rows
    crowded = (
        keyed.groupBy("mask", "bucket").count().where(F.col("count") > limit)
        .select("mask", "bucket", F.ceil(F.col("count") / limit).cast("int").alias("chunks"))
    )
    chunks = F.coalesce("chunks", F.lit(1))
    cells = (
        keyed.join(crowded, ["mask", "bucket"], "left")
        .withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select("node", "fingerprint", "mask", "bucket", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y"))
    )

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        nodes = cell["node"].to_numpy()
        first = group_labels(cell["fingerprint"].to_numpy().view(np.uint64), radius)
        moved = first != np.arange(len(first))
        return pd.DataFrame({"src": nodes[moved], "dst": nodes[first[moved]]})

    return cells.groupBy("mask", "bucket", "x", "y").applyInPandas(links, "src long, dst long")


def near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every document.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that a chain of
    links reaches, the document's own included.  Null, empty and blank texts
    have fingerprint 0 and are linked by it like any other.  Rows that repeat
    an id each get a row; a null id is returned with a null component unless
    another id shares its fingerprint.  An empty table gives an empty result.
    Ids must be integers.
    """
    marked = stored(fingerprints(docs, words_per_shingle, id_col, text_col), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("node")), "distinct-fingerprints")
    components = connected_components(near_links(distinct.where("node is not null"), max_distance))
    labelled = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(labelled, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the documents that ``groups`` puts under another one's id.

    Rows that repeat a kept id all stay, as does a document with a null id;
    ``one_of_each`` is for tables that have such rows.
    """
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(copies, docs[id_col] == F.col("_copy"), "left_anti")


def one_of_each(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, whether or not its rows share an id or have none.

    The row with the smallest id stays, one without an id only if no other has one.
    """
    numbered = stored(docs.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("_n")), "numbered-documents")
    rows = numbered.select("_n", F.col("_row")[id_col].alias("_id"), F.col("_row")[text_col].alias("_text"))
    groups = near_duplicates(rows, words_per_shingle, max_distance, "_n", "_text")
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_n"))
    kept = groups.join(rows.select("_n", "_id"), "_n").groupBy("component_id").agg(first.alias("_first")).select("_first._n")
    return numbered.join(kept, "_n", "left_semi").select("_row.*")
