"""Deal documents into shards of nearly equal size without parting equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm.tables import stored, without

#: Bytes that a document takes beside its text.
OVERHEAD = 16
CELL_BITS = 17


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def text_cell(text: Column) -> Column:
    """The cell that a text falls into by its hash: equal texts share one, null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - CELL_BITS).cast("int")


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The smallest shard size at which ``sizes``, kept in order, fit into ``shards`` shards."""
    ends = list(accumulate(sizes))

    def fits(capacity: int) -> bool:
        done, used = 0, 0
        while done < len(ends) and used < shards:
            done = bisect_right(ends, (ends[done - 1] if done else 0) + capacity)
            used += 1
        return done == len(ends)

    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """For each shard, the end of its run of ``sizes``.

    No run is larger than the smallest feasible capacity.  Cuts start as near
    to equal shares as that allows.  Then each is moved to where the two runs
    beside it are most alike, which never makes the larger one grow, until
    nothing moves.
    """
    if not sizes:
        return [0] * shards
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for shard, least in enumerate(reversed(earliest), 1):
        most = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(_nearest(ends, ends[-1] * shard / shards), least, at), most)
        cuts.append(at)
    for _ in range(10 * shards):
        before = cuts.copy()
        for n in range(shards - 1):
            start = cuts[n - 1] if n else 0
            even = _nearest(ends, (ends[start] + ends[cuts[n + 1]]) / 2)
            larger = [max(ends[c] - ends[start], ends[cuts[n + 1]] - ends[c]) for c in (even, cuts[n])]
            cuts[n] = even if larger[0] < larger[1] else cuts[n]
        if cuts == before:
            break
    return cuts


def _nearest(ends: Sequence[int], value: float) -> int:
    """The place of the entry of the sorted ``ends`` that is closest to ``value``."""
    after = min(bisect_left(ends, value), len(ends) - 1)
    return after - (after > 0 and value - ends[after - 1] < ends[after] - value)


def plan_shards(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each cell.  A cell above an equal share gets a shard of its
    own; the others are cut, in order, for the shards that are left."""
    alone: list[int] = []
    rest = sorted(sizes)
    while len(alone) < shards - 1:
        share = sum(sizes[c] for c in rest) / (shards - len(alone))
        large = sorted((c for c in rest if sizes[c] > share), key=lambda c: (-sizes[c], c))[: shards - 1 - len(alone)]
        if not large:
            break
        alone += large
        rest = [c for c in rest if c not in set(large)]
    plan = {cell: shards - 1 - n for n, cell in enumerate(alone)}
    start = 0
    for shard, end in enumerate(contiguous_cuts([sizes[c] for c in rest], shards - len(alone))):
        plan |= dict.fromkeys(rest[start:end], shard)
        start = end
    return plan


def assign_shards(docs: DataFrame, shards: int = 40, text_col: str = "text") -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards - 1``, which replaces a column of that name.

    Shards are nearly equal in bytes and equal texts are never parted.  Texts
    are ordered by hash in 2**17 cells; only the cells' sizes, a bounded list,
    reach the driver, where the order is cut into runs whose largest is as
    small as possible.  A text whose copies exceed an equal share has a shard
    of its own, and the rest stays balanced.  Null texts count as empty ones.
    An empty table gives an empty result.  Repeated rows stay together.
    """
    cell = text_cell(F.col(text_col))
    sizes = dict(map(tuple, docs.groupBy(cell.alias("cell")).agg(F.sum(document_bytes(F.col(text_col)))).collect()))
    rows = docs.select(F.struct(*without(docs, "shard").columns).alias("_row"), cell.alias("_hash"))
    return _placed(rows, F.col("_hash"), sizes, shards).select("_row.*", "shard")


def _placed(docs: DataFrame, cell: Column, sizes: dict[int, int], shards: int) -> DataFrame:
    plan = sorted(plan_shards(sizes, shards).items())
    table = docs.sparkSession.createDataFrame(plan, "_cell int, shard int")
    return docs.withColumn("_cell", cell).join(F.broadcast(table), "_cell").drop("_cell")


def shard_slots(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", pieces: int = 1024) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every document.

    Shards are those of ``assign_shards``.  ``slot`` numbers the documents of a
    shard from 0 without gaps.  Each shard is numbered in ``pieces`` by the hash
    of the ids, and each piece starts where the ones before it end.
    """
    text = F.col(text_col)
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            document_bytes(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            text_cell(text).alias("cell"),
            F.pmod(F.xxhash64(id_col), F.lit(pieces)).cast("int").alias("piece"),
        ),
        "shard-rows",
    )
    sizes = dict(map(tuple, rows.groupBy("cell").agg(F.sum("size")).collect()))
    placed = _placed(rows, F.col("cell"), sizes, shards)
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("id", "text_crc32", "size"))
    return placed.withColumn("_place", place).join(F.broadcast(starts), ["shard", "piece"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("_place") - 1).alias("slot")
    )
