"""Streaming building blocks over a raw feed read as a stream.

* ``stream_dedupe`` emits a key the first time it is seen and never again
  (``dropDuplicates`` in append mode; its state survives restarts).
* ``stream_resolve_keys`` looks rows up in dimensions that other streams feed,
  and keeps those whose members are missing until they arrive, however late.
* ``run_incremental`` loads each micro-batch into every warehouse table in
  one ``foreachBatch`` pass, dimensions before facts, overwriting a
  ``batch_id=N`` folder per table so a replayed batch changes nothing.
* ``running_counts`` keeps grouped counts and stores a snapshot per trigger.

None of them sets a watermark: no row is ever dropped for lateness.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starlane.operators.keys import resolve_keys
from starlane.sources.storage import list_folders
from starlane.sources.tables import CSV_OPTIONS, read_if_present
from starlane.spec import KeyLookup


def read_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", glob: str | None = None, max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A file folder read as a stream with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def state_partitions(spark: SparkSession) -> int:
    """Into how many partitions a new stream's state is cut."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stream_dedupe(sdf: DataFrame, keys, spread_by=()) -> DataFrame:
    """First row per key, once; later rows with a known key are dropped.

    With ``spread_by`` columns, which are then dropped, the rows of a key are
    first deduplicated in as many parts as the state has partitions.  So a key
    that most rows have is no single task's work: one row of each part is left
    for the second step.
    """
    if not spread_by:
        return sdf.dropDuplicates(list(keys))
    part = F.pmod(F.xxhash64(*spread_by), F.lit(state_partitions(sdf.sparkSession)))
    thinned = sdf.withColumn("_part", part).drop(*spread_by).dropDuplicates([*keys, "_part"])
    return thinned.drop("_part").dropDuplicates(list(keys))


def with_trigger(writer, every: str | None):
    """``every`` like ``"1 minute"`` runs continuously; None runs until caught up."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def append_to_files(sdf: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a file table through the exactly-once file sink."""
    writer = sdf.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, every).start(path)


def stream_resolve_keys(
    sdf: DataFrame,
    dimensions: dict[str, Callable[[bool], DataFrame]],
    lookups: tuple[KeyLookup, ...],
    columns: Sequence[str],
    path: str,
    waiting: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write ``columns`` of each row of ``sdf`` once, as soon as the dimensions have all members that it names.

    ``dimensions`` read a dimension's table, as a stream if called with True.
    Each batch looks up its rows in the tables as they are then.  Rows that lack a
    member go to ``waiting``, and the next batch takes them up again; so only they
    are kept, however long the stream runs.  New members start a batch even if no
    rows arrive.

    Both folders have a ``batch_id=N`` part for each batch, which a replay
    overwrites as a whole, so no row is lost or written twice.
    """
    spark, signals = sdf.sparkSession, None
    for read in dimensions.values():
        arrived = read(True).select(F.lit(1).alias("_signal"))
        signals = arrived if signals is None else signals.union(arrived)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("_signal is null").drop("_signal")
        if batch_id:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{waiting}/batch_id={batch_id - 1}"))
        found = resolve_keys(rows, {name: read(False) for name, read in dimensions.items()}, lookups, how="left").persist()
        known = reduce(Column.__and__, [F.col(lookup.foreign_key).isNotNull() for lookup in lookups])
        write_batch(found.where(known).select(*columns), path, batch_id)
        write_batch(found.where(~known).select(*rows.columns), waiting, batch_id)
        found.unpersist()

    return run_incremental(sdf.unionByName(signals, allowMissingColumns=True), load, checkpoint, every)


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """A table written per batch, optionally only the batches before ``before``."""
    df = read_if_present(spark, path)
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch_id=N`` folder of a table: a replay rewrites the same rows."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_incremental(sdf: DataFrame, load_batch: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run ``load_batch(batch, batch_id)`` for each micro-batch, with a checkpoint."""
    writer = sdf.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def running_counts(sdf: DataFrame, keys, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Counts per key over all input so far; each trigger stores the full result
    as snapshot ``batch_id=N`` (replacing it on replay)."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    counts = sdf.groupBy(*keys).agg(F.count(F.lit(1)).alias("legs"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(writer, every).start()


def latest_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The most recent snapshot stored by ``running_counts`` (with ``schema``,
    including ``batch_id``, an empty folder reads as no counts)."""
    finished = list_folders(spark, f"{path}/batch_id=*/_SUCCESS")
    if not finished:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path).drop("batch_id")
    last = max(int(re.search(r"batch_id=(\d+)/", found)[1]) for found in finished)
    return spark.read.parquet(f"{path}/batch_id={last}")
