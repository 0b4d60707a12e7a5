"""Benchmark passages in training documents, found through an FM-index of each shard."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import without

#: ASCII digits, a-z and every non-ASCII character make up words.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPANS = "array<struct<first:int,last:int,start:int,stop:int>>"


class WaveletRanks:
    """Counts how often a code occurs before a position, in one step per bit of the code."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (codes >> shift & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((shift, before, len(codes) - int(before[-1])))
            codes = np.concatenate((codes[~ones], codes[ones]))

    def rank(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, before, zeros in self.levels:
            one = (code >> shift & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            at = np.where(one, zeros + before[at], at - before[at])
        return at - start


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  Code 0 ends a passage; each 0
    counts as a symbol of its own, so no comparison runs past one."""
    ends = codes == 0
    rank = codes.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        later = np.zeros_like(rank)
        later[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + later
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        if rank[order[-1]] == len(codes) - 1:
            return order
        step *= 2


class FMIndex:
    """Finds word sequences in a text of word codes that ends with code 0.

    Only every ``rate``-th suffix position is kept, and those that begin a
    passage; any other is found by walking back to the nearest one.
    """

    def __init__(self, codes: np.ndarray, vocabulary: int, rate: int = 16):
        order = sorted_suffixes(codes)
        self.bwt = codes[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=vocabulary + 1))))
        self.ranks = WaveletRanks(self.bwt, max(1, vocabulary.bit_length()))
        self.kept = (order % rate == 0) | (self.bwt == 0)
        self.kept_before = np.cumsum(self.kept) - 1
        self.positions = order[self.kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each row of ``phrases``, read from its last word back."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt))
        for code in phrases.T[::-1]:
            low = self.first[code] + self.ranks.rank(code, low)
            high = self.first[code] + self.ranks.rank(code, high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the order."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(lost := np.flatnonzero(~self.kept[rows])):
            code = self.bwt[rows[lost]]
            rows[lost] = self.first[code] + self.ranks.rank(code, rows[lost])
            steps[lost] += 1
        return self.positions[self.kept_before[rows]] + steps


class Phrases(NamedTuple):
    """The distinct windows of benchmark items: word codes, and per window length the windows and the owners of each.

    Windows with the same items have the same entry of ``owners``, the items' ids.
    """

    codes: dict[bytes, int]
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    owners: list[set[str | None]]


def _phrases(items: list[tuple[str | None, list[bytes]]], window: int) -> Phrases:
    codes: dict[bytes, int] = {}
    found: dict[int, dict[tuple, dict]] = defaultdict(lambda: defaultdict(dict))
    for n, (_, words) in enumerate(items):
        own = [codes.setdefault(w, len(codes) + 1) for w in words]
        width = min(window, len(own))
        for i in range(len(own) - width + 1):
            found[width][tuple(own[i : i + width])][n] = None
    owners: dict[tuple, int] = {}
    windows = {
        width: (np.array(list(own)), np.array([owners.setdefault(tuple(items_of), len(owners)) for items_of in own.values()]))
        for width, own in found.items()
    }
    return Phrases(codes, windows, [{items[n][0] for n in numbers} for numbers in owners])


def phrase_blocks(items: DataFrame, window: int, id_col: str, text_col: str, block_words: int) -> Iterator[Phrases]:
    """The items' windows in blocks of about ``block_words`` words, each small enough to send to every task."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator()
    for name, text in rows:
        if words := WORD.findall(bytes(text or b"").lower()):
            block.append((name, words))
            size += len(words)
        if size >= block_words:
            yield _phrases(block, window)
            block, size = [], 0
    if block:
        yield _phrases(block, window)


def _hits(docs: list[list[bytes]], phrases: Phrases, rate: int) -> Iterator[tuple[int, int, int, int]]:
    """``(document, first word, end, owners)`` of each occurrence of a window in a shard.

    Words that no item has can't be part of an occurrence, so they end a
    passage, and passages shorter than the shortest window are left out of
    the index.
    """
    if not phrases.windows:
        return
    sizes = np.array([len(words) + 1 for words in docs])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    codes = np.zeros(starts[-1], np.int64)
    for at, words in zip(starts, docs):
        codes[at : at + len(words)] = np.fromiter(map(phrases.codes.get, words, repeat(0)), np.int64, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (codes > 0).astype(np.int8)))))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= min(phrases.windows)]
    if not len(runs):
        return
    marks = np.zeros(len(codes) + 1, np.int8)
    marks[runs[:, 0]] += 1
    marks[runs[:, 1] + 1] -= 1
    where = np.flatnonzero(np.cumsum(marks[:-1]))
    index = FMIndex(codes[where], len(phrases.codes), rate)
    for width, (windows, owners) in phrases.windows.items():
        low, high = index.search(windows)
        found = high - low
        rows = np.repeat(high - np.cumsum(found), found) + np.arange(found.sum())
        at = where[index.locate(rows)]
        doc = np.searchsorted(starts, at, "right") - 1
        for d, begin, owner in zip(doc.tolist(), (at - starts[doc]).tolist(), np.repeat(owners, found).tolist()):
            yield d, begin, begin + width, owner


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shard_words: int = 1_000_000,
    sample_rate: int = 16,
    block_words: int = 500_000,
) -> DataFrame:
    """``docs`` with the passages that they share with benchmark ``items``.

    A passage is any run of ``window`` words of an item, or the whole of a
    shorter item.  A-Z is lower-cased; punctuation and white space don't
    count.  New columns: ``n_words``; ``spans``, the merged ranges of matching
    words, as word numbers ``first`` to ``last`` and byte offsets ``start`` to
    ``stop`` of the UTF-8 text (ends excluded); ``items``, the ids of the items
    found, as sorted strings.  Columns of these names are replaced.

    Null and empty texts have no words and match nothing; the same goes for
    items.  An item with a null id still marks words, but isn't listed.
    Repeated rows each get their result.  With no items nothing matches.

    Documents never leave their partition.  Each batch is cut into shards of
    about ``shard_words`` words and an index is built for each; a single longer
    document is a shard of its own.  ``items`` are sent to the tasks in blocks
    of ``block_words`` words, one pass over the documents for each block.
    """
    kept = without(docs, "n_words", "spans", "items")
    out = kept.select(
        "*",
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
        F.col(text_col).cast("binary").alias("_bytes"),
    )
    blocks = phrase_blocks(items, window, item_id, item_text, block_words)
    for phrases in [next(blocks, Phrases({}, {}, []))]:
        out = _marked(out, phrases, shard_words, sample_rate)
    for phrases in blocks:
        out = _marked(out, phrases, shard_words, sample_rate)
    return out.drop("_bytes")


def _marked(docs: DataFrame, phrases: Phrases, shard_words: int, rate: int) -> DataFrame:
    """``docs`` with the spans and items of one block of phrases added to those that they have."""

    named: dict[frozenset[int], list[str]] = {}

    def items_of(owners: frozenset[int]) -> list[str]:
        """The sorted ids behind some sets of owners; documents that share a passage share the list."""
        if owners not in named:
            if len(named) == 1000:
                named.clear()
            named[owners] = sorted(set().union(*(phrases.owners[n] for n in owners)) - {None})
        return named[owners]

    def shard(texts: list[bytes], words: list[list[bytes]], spans: list[list[dict]], names: list[list[str]]):
        new, seen = defaultdict(set), defaultdict(set)
        for doc, first, last, owner in _hits(words, phrases, rate):
            new[doc].add((first, last))
            seen[doc].add(owner)
        for doc, found in new.items():
            ends = [m.span() for m in WORD.finditer(texts[doc].lower())]
            whole = _merged([*found, *((s["first"], s["last"]) for s in spans[doc])])
            spans[doc] = [{"first": a, "last": b, "start": ends[a][0], "stop": ends[b - 1][1]} for a, b in whole]
            items = items_of(frozenset(seen[doc]))
            names[doc] = sorted({*names[doc], *items}) if names[doc] else items
        return [len(w) for w in words], spans, names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, size, texts, words = 0, 0, [], []
            for n, text in enumerate(batch["_bytes"], 1):
                texts.append(text.as_py() or b"")
                words.append(WORD.findall(texts[-1].lower()))
                size += len(words[-1])
                if size >= shard_words or n == len(batch):
                    part = batch.slice(at, n - at)
                    made = dict(zip(("n_words", "spans", "items"), shard(texts, words, part["spans"].to_pylist(), part["items"].to_pylist())))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(made[f.name], f.type) if f.name in made else part[f.name] for f in batch.schema],
                        schema=batch.schema,
                    )
                    at, size, texts, words = n, 0, [], []

    return docs.mapInArrow(scan, docs.schema)


def text_without(text: Column, spans: Column) -> Column:
    """``text`` less the byte ranges ``start`` to ``stop`` of ``spans``; the parts left are joined by line breaks."""
    raw = text.cast("binary")
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    parts = F.zip_with(begins, stops, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
    cut = F.array_join(F.filter(parts, lambda p: F.trim(p) != ""), "\n")
    return F.when(F.size(spans) > 0, cut).otherwise(text)
