"""Mix document sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm.tables import stored

#: Words end at ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: More documents of one size and source than this are dealt out to several groups.
GROUP_ROWS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``sources(source, source_size)`` with the ``target`` size of each.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times the total size.  No target is above ``max_copies`` times its
    source; what is cut off goes to the others by weight.  So every target is
    ``least(limit, weight * level)`` for one level.  If the sources with the
    lowest limits by weight are full, the rest give a level; the right one is
    the largest of these.  The table has a row per source, which is all that
    the unpartitioned windows sort.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sized = sources.select(
        "source",
        "source_size",
        (F.col("source_size") * max_copies).cast("double").alias("_limit"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")).alias("_weight"),
    )
    filled = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    fuller = filled.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(fuller), F.lit(0.0))) / (
        F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(fuller), F.lit(0.0))
    )
    levels = sized.withColumn("_level", level)
    target = F.least("_limit", F.col("_weight") * F.max("_level").over(whole))
    return levels.select("source", "source_size", target.alias("target"))


def _same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def _rate(max_copies: int) -> Column:
    """How often a document is taken on average: tilted by its size, never above the limit."""
    tilted = F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size") / F.col("mean_size")))
    return F.when(F.col("target") >= F.col("source_size") * max_copies, F.lit(float(max_copies))).otherwise(tilted)


def balanced_tilts(strata: DataFrame, sources: DataFrame, max_copies: int, tolerance: float = 1e-3, rounds: int = 40) -> DataFrame:
    """``sources`` with the ``tilt`` at which each source's expected size meets its target.

    Among all rates that meet the targets, ``exp(tilt * size / mean size)`` stays
    closest to one copy of each document, in relative entropy.  The tilts
    solve the convex dual of that problem.  Each round sums the gradient and
    the curvature of the dual over all ``strata`` and takes a Newton step for
    every source at once; a step that leaves the interval known to hold the
    solution halves it instead.
    """
    state = stored(
        sources.select("*", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("_low"), F.lit(60.0).alias("_high")), "tilts"
    )
    for _ in range(rounds):
        joined = strata.join(state, _same(strata, state, "source")).drop(strata["source"])
        words = F.col("docs") * F.col("size") * _rate(max_copies)
        bends = F.when(_rate(max_copies) < max_copies, words * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = joined.groupBy(*state.columns).agg((F.sum(words) - F.col("target")).alias("_gap"), F.sum(bends).alias("_slope"))
        low = F.when(F.col("_gap") < 0, F.col("tilt")).otherwise(F.col("_low"))
        high = F.when(F.col("_gap") > 0, F.col("tilt")).otherwise(F.col("_high"))
        step = F.col("tilt") - F.col("_gap") / F.nullif(F.col("_slope"), F.lit(0.0))
        done = F.abs("_gap") <= F.col("target") * tolerance
        new = F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = stored(
            sums.select(*sources.columns, new.alias("tilt"), low.alias("_low"), high.alias("_high"), (~done).alias("_open")), "tilts"
        )
        if not state.where("_open").head(1):
            break
        state = state.drop("_open")
    return state.select(*sources.columns, "tilt")


def _whole_copies(strata: DataFrame, max_copies: int, corrections: int = 5) -> DataFrame:
    """``strata`` with ``copies``, a whole number for all documents of a stratum together.

    The expected numbers are rounded as a running total, largest documents
    first.  What a source then lacks, or has too much, is made up from its
    largest documents that fit the gap; each further pass closes the gap that
    the last one left.
    """
    source = Window.partitionBy("source")
    order = source.orderBy(F.desc("size"), "chunk")
    expected = F.sum(F.col("docs") * _rate(max_copies)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    out = strata.withColumn("_until", F.floor(expected + 0.5)).withColumn(
        "copies", F.col("_until") - F.coalesce(F.lag("_until").over(order), F.lit(0))
    )
    for _ in range(corrections):
        gap = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        out = out.withColumn("_gap", gap)
        room = F.when(F.col("_gap") > 0, F.col("docs") * max_copies - F.col("copies")).otherwise(F.col("copies"))
        out = out.withColumn("_room", F.when((F.col("size") > 0) & (F.col("size") <= F.abs("_gap")), room).otherwise(0))
        larger = F.coalesce(
            F.sum(F.col("_room") * F.col("size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        fits = F.floor((F.abs("_gap") - larger) / F.nullif(F.col("size"), F.lit(0)))
        moved = F.coalesce(F.greatest(F.lit(0), F.least(F.col("_room"), fits)), F.lit(0))
        out = out.withColumn("_moved", moved).withColumn("copies", F.col("copies") + F.signum("_gap").cast("long") * F.col("_moved"))
    return out


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many copies of each document bring every source to its target size.

    Returns ``(id, size, source_size, target, copies)`` for every row of
    ``docs``; sizes are in words.  ``source_targets`` tells how targets follow
    from ``weights`` and ``share``.  The copies of a source add up to its target
    as closely as its document sizes allow, and no document has more than
    ``max_copies``.  The choice depends on ids and sizes only, so reruns agree.

    Null sources are one source, last in order.  Documents without words have
    size 0, and their copies don't count towards a target.  An empty table
    gives an empty result.

    Documents of one source and size are interchangeable, so all sums run over
    their counts.  A source with S words has at most sqrt(2 S) different sizes,
    which bounds what a window over one source sorts.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "sizes")
    equal = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("docs")), "size-counts")
    crowded = equal.where(F.col("docs") > GROUP_ROWS).select("source", "size", F.ceil(F.col("docs") / GROUP_ROWS).alias("_chunks"))
    dealt = sizes.join(crowded, _same(sizes, crowded, "source", "size"), "left").select(
        "id", sizes["source"], sizes["size"], F.pmod(F.xxhash64("id"), F.coalesce("_chunks", F.lit(1))).alias("chunk")
    )
    totals = equal.groupBy("source").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size"), F.sum("docs").alias("_docs")
    )
    targets = source_targets(totals.select("source", "source_size"), weights, share, max_copies)
    sources = targets.join(totals, _same(targets, totals, "source")).select(
        targets["source"], targets["source_size"], "target", F.greatest(F.lit(1.0), targets["source_size"] / F.col("_docs")).alias("mean_size")
    )
    tilts = balanced_tilts(equal, sources, max_copies)
    strata = dealt.groupBy("source", "size", "chunk").agg(F.count("*").alias("docs"))
    known = strata.join(tilts, _same(strata, tilts, "source")).drop(tilts["source"])
    copies = _whole_copies(known, max_copies)
    order = Window.partitionBy("source", "size", "chunk").orderBy(F.xxhash64("id"), "id")
    ranked = dealt.withColumn("_place", F.row_number().over(order))
    extra = (F.col("_place") <= F.col("copies") % F.col("docs")).cast("long")
    return ranked.join(copies, _same(ranked, copies, "source", "size", "chunk")).select(
        F.col("id").alias(id_col),
        ranked["size"],
        "source_size",
        "target",
        (F.floor(F.col("copies") / F.col("docs")) + extra).alias("copies"),
    )


def repeated(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each document as often as ``mix`` takes it.

    Rows that share an id, or have none, are all taken as often as the one of
    them that is taken most.
    """
    most = mix.groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_own"))
    taken = rows.join(most, F.col("_own").eqNullSafe(F.col("_id")))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select("_row.*")
