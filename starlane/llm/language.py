"""Language of a text by its nearest centroid among character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import sampled_ids, without

UNKNOWN = "und"
FEATURES = 1 << 13
#: A-Z become lower case, other ASCII characters become blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
PIECE = 1 << 20


class Centroids(NamedTuple):
    """``vectors`` has a row of unit length for each cluster; ``languages`` names its language.

    ``floors`` has, for each cluster and each power of two of different n-grams
    in a text, the similarity under which the text isn't of that language.
    """

    languages: list[str]
    weights: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray


def ngram_counts(text: bytes) -> np.ndarray:
    """How often each hashed run of three bytes occurs in the letters of a UTF-8 text."""
    plain = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8)
    total = np.zeros(FEATURES, np.float32)
    for at in range(0, len(plain) - 2, PIECE):
        piece = plain[at : at + PIECE + 2].astype(np.uint32)
        code = (piece[:-2] << 16 | piece[1:-1] << 8 | piece[2:]) * np.uint32(2654435761) >> np.uint32(19)
        total += np.bincount(code, minlength=FEATURES)
    total[(0x202020 * 2654435761 & 0xFFFFFFFF) >> 19] = 0  # runs of blanks
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids; each first one is the row farthest from those before it."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack((centres, rows[(rows @ centres.T).max(axis=1).argmin()]))
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.array([rows[nearest == c].mean(axis=0) for c in np.unique(nearest)]))
    return centres


def _sizes(counts: np.ndarray) -> np.ndarray:
    """The power of two of each row's different n-grams; repeating a text doesn't raise it."""
    return np.log2(np.maximum((counts > 0).sum(axis=-1), 1)).astype(int)


def _floors(texts: list[bytes], vectors: np.ndarray, weights: np.ndarray, clusters: int) -> np.ndarray:
    """Half of the least similarity that texts of a language, and their first and last parts, have to centroids of its other texts.

    A size's floor is never above that of a larger one.  A single
    text tells nothing, so its language rejects nothing.
    """
    least = np.full(FEATURES.bit_length(), np.inf)
    if len(texts) > 1:
        centres = _clusters(vectors[::2], clusters)
        for text in texts[1::2]:
            ends = [part for n in range(3, 15, 2) for part in (text[: 1 << n], text[-1 << n :])]
            parts = [part for part in ends if _has_letters(part)] + [text]
            counts = np.array([ngram_counts(part) for part in parts])
            np.minimum.at(least, _sizes(counts), (_unit(np.log1p(counts) * weights) @ centres.T).max(axis=1))
    seen = np.minimum.accumulate(least[::-1])[::-1] / 2
    return np.where(np.isfinite(seen), seen, seen[np.isfinite(seen)].max(initial=0)).astype(np.float32)


def fit_centroids(
    labelled: DataFrame, rows_per_language: int = 300, clusters: int = 4, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> Centroids:
    """Centroids of ``clusters`` groups of texts for each language in ``labelled``.

    They are fitted on at most ``rows_per_language`` documents of a language,
    those whose ids have the smallest hashes.  Rows without an id, a language or
    any letters teach nothing.
    """
    ids = sampled_ids(labelled.where(F.col(text_col).isNotNull()), id_col, lang_col, rows_per_language)
    texts = labelled.select(F.col(id_col).alias("_own"), F.col(text_col).cast("binary").alias("_text"))
    rows = texts.join(F.broadcast(ids), F.col("_own") == F.col("_id")).select("_group", "_text").collect()
    return _centroids_of(sorted((lang, bytes(text)) for lang, text in rows if text and _has_letters(text)), clusters)


def _centroids_of(rows: list[tuple[str, bytes]], clusters: int) -> Centroids:
    if not rows:
        return Centroids([], np.ones(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), np.zeros((0, FEATURES.bit_length()), np.float32))
    counts = np.log1p([ngram_counts(text) for _, text in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors, names = _unit(counts * weights), np.array([lang for lang, _ in rows])
    found = {lang: _clusters(vectors[names == lang], clusters) for lang in np.unique(names)}
    floors = [_floors([text for name, text in rows if name == lang], vectors[names == lang], weights, clusters) for lang in found]
    return Centroids(
        [str(lang) for lang, c in found.items() for _ in c],
        weights,
        np.vstack(list(found.values())).astype(np.float32),
        np.repeat(floors, [len(c) for c in found.values()], axis=0),
    )


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the part that is kept from training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _has_letters(text: bytes) -> bool:
    return bool(text.translate(None, bytes(c for c in range(128) if LETTERS[c] == 32))) and any(map(str.isalpha, text.decode(errors="ignore")))


def identify_language(docs: DataFrame, centroids: Centroids, min_similarity: float | None = 0.1, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language``, ``similarity`` and ``rejected``, which replace columns of these names.

    ``language`` is that of the centroid with the largest cosine to the whole
    text, ties to the one that comes first by name, and ``similarity`` is that
    cosine.  A text that is null or has no letters is ``und`` with similarity 0.
    ``rejected`` marks those, and texts too far from every centroid, below
    ``min_similarity``; if that is None, farther from each than labelled texts of
    its language with as many different n-grams are, by the ``floors`` of
    ``centroids``.  Without any centroid every text is ``und``.
    """
    kept = without(docs, "language", "similarity", "rejected")
    names = np.array([*centroids.languages, UNKNOWN], object)

    def nearest(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best, cosine, rejected = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.ones(len(texts), bool)
        known = [n for n, text in enumerate(texts) if _has_letters(text)] if len(names) > 1 else []
        if known:
            counts = np.array([ngram_counts(texts[n]) for n in known])
            vectors = _unit(np.log1p(counts) * centroids.weights)
            near = vectors @ centroids.vectors.T
            best[known], cosine[known] = near.argmax(axis=1), near.max(axis=1).clip(0, 1)
            rejected[known] = cosine[known] < min_similarity if min_similarity is not None else (near < centroids.floors[:, _sizes(counts)].T).all(axis=1)
        return names[best], cosine, rejected

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found, cosine, rejected = nearest([t.as_py() or b"" for t in part["_bytes"]])
                results = [pa.array(found, pa.string()), pa.array(cosine), pa.array(rejected)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *results], [*part.schema.names[:-1], "language", "similarity", "rejected"])

    schema = kept.schema.add("language", "string").add("similarity", "double").add("rejected", "boolean")
    return kept.withColumn("_bytes", F.col(text_col).cast("binary")).mapInArrow(scan, schema)
