"""Rearrange texts so that a model learns to fill in their middle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import without

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Chunks are 2,048 bytes on average; the bounds keep the memo's memory bounded.
CHUNK_BITS, SHORTEST_CHUNK, LONGEST_CHUNK = 11, 64, 1 << 16
GEAR = np.random.default_rng(0).integers(0, 1 << 32, 256, dtype=np.uint32)
SLICE_BYTES = 16 << 20


class Summary(NamedTuple):
    """What a chunk adds to a text: its characters, and for each line end in it the bytes and characters before."""

    chars: int
    line_bytes: np.ndarray
    line_chars: np.ndarray


def chunk_ends(text: bytes) -> list[int]:
    """Where ``text`` is cut into chunks: wherever a rolling hash of the last 32 bytes starts with zeros.

    Cuts depend on the bytes near them alone, so a passage that several texts
    share falls into the same chunks in each.
    """
    rolled = GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8, 16):
        rolled[step:] += rolled[:-step] << step
    cuts = np.flatnonzero(rolled >> (32 - CHUNK_BITS) == 0) + 1
    cuts = cuts[np.diff(cuts, prepend=0) >= SHORTEST_CHUNK].tolist()
    ends = [0]
    for cut in [*cuts, len(text)]:
        ends += range(ends[-1] + LONGEST_CHUNK, cut, LONGEST_CHUNK)
        ends.append(cut)
    return [end for n, end in enumerate(ends[1:]) if end > ends[n]]


@lru_cache(maxsize=2048)
def chunk_summary(chunk: bytes) -> Summary:
    """The summary of a chunk, kept for its next appearance; the memo compares the chunk's whole content."""
    data = np.frombuffer(chunk, np.uint8)
    chars = np.cumsum((data & 0xC0) != 0x80)
    ends = np.flatnonzero(data == 10)
    return Summary(int(chars[-1]), ends + 1, chars[ends])


class Lines:
    """The lines of a text, counted and located through the summaries of its chunks."""

    def __init__(self, text: bytes):
        ends = chunk_ends(text)
        self.starts = [0, *ends]
        self.parts = [chunk_summary(text[a:b]) for a, b in zip(self.starts, ends)]
        self.chars = np.cumsum([0, *(p.chars for p in self.parts)])
        self.breaks = np.cumsum([0, *(len(p.line_bytes) for p in self.parts)])
        self.count = int(self.breaks[-1]) + (text[-1:] not in (b"", b"\n"))

    def end(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if lines > self.breaks[-1]:
            return self.starts[-1], int(self.chars[-1])
        if not lines:
            return 0, 0
        at = int(np.searchsorted(self.breaks, lines)) - 1
        place = lines - self.breaks[at] - 1
        return int(self.starts[at] + self.parts[at].line_bytes[place]), int(self.chars[at] + self.parts[at].line_chars[place])


def rearranged(text: bytes, key: str, rate: int, suffix_first: int) -> tuple[bytes, int, str, int | None, int | None]:
    """``(text, lines, form, prefix_chars, middle_chars)`` for one text; ``key`` decides all draws."""
    lines, digest = Lines(text), sha256(key.encode()).hexdigest()
    draws = [int(digest[n : n + 8], 16) for n in range(0, 32, 8)]
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, lines.count, "plain", None, None
    (a, a_chars), (b, b_chars) = (lines.end(n) for n in sorted(draw % (lines.count + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return b"".join(parts), lines.count, form, a_chars, b_chars - a_chars


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``rate`` percent of the texts cut in three at line ends and rearranged.

    A text becomes ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or, in
    ``suffix_first`` percent of cases, ``<S>suffix<P>prefix<M>middle`` (``spm``).
    Form ``plain`` is the text as it was: empty ones, those not drawn, and those
    that hold one of the marks.  A null text becomes an empty one.  New columns,
    which replace others of their names: ``n_lines``, ``form``, and the lengths
    ``prefix_chars`` and ``middle_chars``, null for plain texts.

    ``seed`` and the id decide the cuts, so reruns agree and rows that repeat an
    id with the same text come out alike; all null ids draw alike.  An empty
    table gives an empty result.
    """
    made = ("n_lines", "form", "prefix_chars", "middle_chars")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in without(docs, *made, text_col).columns]).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).alias("key"),
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                part = batch.slice(a, b - a)
                found = [rearranged(t.as_py(), k, rate, suffix_first) for t, k in zip(part["text"], part["key"].to_pylist())]
                kinds = (pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays([part["row"], *columns], ["row", "text", *made])

    schema = rows.drop("key").schema.add("n_lines", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long")
    return rows.mapInArrow(scan, schema).select("row.*", F.col("text").cast("string").alias(text_col), *made)


def restored(text: Column, form: Column) -> Column:
    """The original text of one that ``fill_in_middle`` has rearranged."""
    parts = F.split(text, "<[PSM]>")
    first, second, middle = (F.get(parts, F.lit(n)) for n in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(text)
