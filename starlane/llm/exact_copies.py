"""Find equal texts through an extendible-hash index on shared files."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import stored

KEY_BITS = 63
#: The directory never has more than 2**CELL_BITS entries, however large the corpus is.
CELL_BITS = 17
#: Texts that a task holds at once while it looks for copies among its own rows.
BLOCK_BYTES = 32 << 20


def build_directory(sizes: dict[int, int], capacity: int, cell_bits: int = CELL_BITS) -> tuple[int, list[int]]:
    """``(depth, buckets)``: the bucket of every key prefix of ``depth`` bits, numbered in key order.

    ``sizes`` has the bytes of every cell, a prefix of ``cell_bits`` bits.  A
    bucket above ``capacity`` is split by its next bit; when it already uses
    all bits of the directory, the directory doubles first.  Buckets of a
    single cell stay whole.
    """
    ends = [0]
    for cell in range(1 << cell_bits):
        ends.append(ends[-1] + sizes.get(cell, 0))

    def size(bits: int, prefix: int) -> int:
        free = cell_bits - bits
        return ends[(prefix + 1) << free] - ends[prefix << free]

    depth, directory = 0, [(0, 0)]
    while overfull := {b for b in set(directory) if b[0] < cell_bits and size(*b) > capacity}:
        if any(bits == depth for bits, _ in overfull):
            directory, depth = [b for b in directory for _ in range(2)], depth + 1
        directory = [(b[0] + 1, n >> (depth - b[0] - 1)) if b in overfull else b for n, b in enumerate(directory)]
    number = {b: n for n, b in enumerate(dict.fromkeys(directory))}
    return depth, [number[b] for b in directory]


def _index_rows(docs: DataFrame, id_col: str, text_col: str, key_bits: int) -> DataFrame:
    """``(id, slot, digest, key, copies, size, text)`` for every document.

    A slot is a set of equal texts that one task has met together.  Only one
    row of a slot, that with the largest id, carries the text and its key, so
    that a text with very many copies is moved once for each task.
    """
    mask = ~((1 << (KEY_BITS - key_bits)) - 1)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    names = ["id", "slot", "digest", "key", "copies", "size", "text"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[bytes, list] = {}
        held, first = 0, TaskContext.get().partitionId() << 36

        def entries() -> pa.RecordBatch:
            out = []
            for slot, (text, ids) in enumerate(slots.items(), first):
                digest = sha256(text).digest()
                key = (int.from_bytes(digest[:8]) >> 1) & mask
                best = max(range(len(ids)), key=lambda n: (ids[n] is not None, ids[n]))
                out += [(i, slot, digest, *((key, len(ids), len(text), text) if n == best else (None,) * 4)) for n, i in enumerate(ids)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [id_type, *kinds])], names)

        for batch in batches:
            id_type = batch["id"].type
            for own, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py()
                if text in slots:
                    slots[text].append(own)
                else:
                    slots[text] = [own]
                    held += len(text)
                held += 64
                if held >= BLOCK_BYTES:
                    yield entries()
                    first += len(slots)
                    held, slots = 0, {}
        if slots:
            yield entries()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(gather, f"id {kind}, slot long, digest binary, key long, copies long, size long, text binary")


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(slot, keep_slot, keep_id, group_size)`` from entries in order of their keys.

    Texts of one key form a chain, and a slot joins the member of the chain
    whose bytes equal its own.
    """
    chain: dict[bytes, list[tuple]] = {}
    last, done, id_type = None, [], None

    def close() -> None:
        for slots in chain.values():
            keep = max((own is not None, own, -slot) for own, slot, _ in slots)
            total = sum(copies for _, _, copies in slots)
            done.extend((slot, -keep[2], keep[1], total) for _, slot, _ in slots)

    def result() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), id_type, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], ["slot", "keep_slot", "keep_id", "group_size"])

    for batch in batches:
        id_type = batch["id"].type
        for key, own, slot, copies, text in zip(*(batch[c].to_pylist() for c in ("key", "id", "slot", "copies")), batch["text"]):
            if key != last:
                close()
                chain, last = {}, key
            chain.setdefault(text.as_py(), []).append((own, slot, copies))
        if done:
            yield result()
            done = []
    close()
    if done:
        yield result()


def equal_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 32 << 20, key_bits: int = KEY_BITS
) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every document.

    Documents form a group if their texts have the same bytes; a null text
    counts as empty.  The row with the largest id stays (``kept``), one without
    an id only if no other has one.  Of rows that repeat this id with the same
    text, one stays.  An empty table gives an empty result.

    Each task first puts equal texts among its own rows together and writes
    them to the session's shared folder.  There they are indexed by the first
    ``key_bits`` bits of a hash: buckets above ``bucket_bytes`` are split, and one
    task owns each bucket's range of keys.  It reads its entries in order of
    the keys, so that it holds only the different texts of one key, and
    compares texts of the same key byte by byte.
    """
    rows = stored(_index_rows(docs, id_col, text_col, key_bits), "text-index")
    entries = rows.where("key is not null")
    cell = F.shiftright("key", KEY_BITS - CELL_BITS).cast("int")
    sizes = dict(map(tuple, entries.groupBy(cell).agg(F.sum(F.col("size") + 64)).collect()))
    depth, buckets = build_directory(sizes, bucket_bytes)
    directory = docs.sparkSession.createDataFrame(list(enumerate(buckets)), "prefix long, bucket int")
    owned = (
        entries.withColumn("prefix", F.shiftright("key", KEY_BITS - depth))
        .join(F.broadcast(directory), "prefix")
        .select("bucket", "key", "id", "slot", "copies", "text")
        .repartitionById(max(buckets) + 1, "bucket")
        .sortWithinPartitions("key")
    )
    kind = rows.schema["id"].dataType.simpleString()
    groups = owned.mapInArrow(_settled, f"slot long, keep_slot long, keep_id {kind}, group_size long")
    return rows.select("id", "slot", "digest", F.col("key").isNotNull().alias("first")).join(groups, "slot").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("first") & (F.col("slot") == F.col("keep_slot"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest id."""
    numbered = stored(docs.select(F.struct("*").alias("_row"), F.monotonically_increasing_id().alias("_n")), "numbered-documents")
    rows = numbered.select("_n", F.col("_row")[id_col].alias("_id"), F.col("_row")[text_col].alias("_text"))
    groups = equal_texts(rows, "_n", "_text").select("_n", "keep_id")
    last = F.max(F.struct(F.col("_id").isNotNull(), "_id", "_n"))
    kept = groups.join(rows.select("_n", "_id"), "_n").groupBy("keep_id").agg(last.alias("_last")).select("_last._n")
    return numbered.join(kept, "_n", "left_semi").select("_row.*")
