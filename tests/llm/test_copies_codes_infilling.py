"""Equal texts, vector codes and infilling against brute force and exact round trips."""

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlane.llm import codebooks, exact_copies, infilling, jobs


def test_directory_doubles_until_buckets_fit():
    draw = random.Random(4)
    sizes = {cell: draw.randrange(50) for cell in range(0, 256, 3)} | {7: 1000}
    depth, buckets = exact_copies.build_directory(sizes, 200, cell_bits=8)
    held, cells = defaultdict(int), defaultdict(set)
    for cell, size in sizes.items():
        held[buckets[cell >> (8 - depth)]] += size
        cells[buckets[cell >> (8 - depth)]].add(cell)
    assert len(buckets) == 1 << depth and buckets == sorted(buckets) and set(held.values())
    assert all(size <= 200 or cells[b] == {7} for b, size in held.items())
    assert exact_copies.build_directory({}, 10, cell_bits=8) == (0, [0])


@pytest.mark.parametrize("key_bits", [63, 2, 0])
def test_equal_texts_match_grouping_by_hand(spark, key_bits):
    draw = random.Random(5)
    texts = [None, "", " ", "a", "A", "é", "é", "long " * 50_000, *(f"text {n}" for n in range(40))]
    rows = [(n, draw.choice(texts[: 4 + n % 44]), "mine") for n in range(600)] + [(5, "twice", "mine"), (5, "twice", "mine"), (None, "twice", "mine"), (None, "alone", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5)
    groups = defaultdict(list)
    for own, text, _ in rows:
        groups[text or ""].append(own)
    found = exact_copies.equal_texts(docs, bucket_bytes=1000, key_bits=key_bits).collect()
    expected = sorted(
        (str(own), str(max((i for i in ids if i is not None), default=None)), len(ids), sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for own in ids
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert all(r.doc_id == r.keep_id for r in found if r.kept) and sum(r.kept for r in found) == len(groups)


def test_without_copies_keeps_one_whole_row_of_each_text(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (None, "a", "z"), (None, None, "n"), (3, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _n string")
    assert sorted(map(tuple, exact_copies.without_copies(docs).collect())) == [(2, "a", "y"), (3, "", "e")]
    assert exact_copies.without_copies(docs.limit(0)).count() == exact_copies.equal_texts(docs.limit(0)).count() == 0


def by_hand(own, text: str) -> tuple:
    lines = text.splitlines(keepends=True) if "\r" not in text else None
    digest = sha256(f"7:{own}".encode()).hexdigest()
    h = [int(digest[n : n + 8], 16) for n in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), out


def test_infilling_matches_lines_by_hand_and_restores(spark):
    draw = random.Random(6)
    shared = "".join("é漢x \n"[draw.randrange(5)] for _ in range(9000))
    texts = ["", "\n", "a", "a\n", "\n\nb", "<P>", "x<\nS>", "one <M>\ntwo", "y" * 300_000, "z" * 70_000 + "\n" + "z" * 70_000, shared]
    texts += [shared[draw.randrange(9000) :] + "tail\n" * n + shared for n in range(30)]
    docs = spark.createDataFrame([(n, text, "mine") for n, text in enumerate(texts)] + [(90, None, "mine"), (0, "", "mine")], "doc_id long, text string, form string")
    made = infilling.fill_in_middle(docs)
    for row in made.withColumn("back", infilling.restored(F.col("text"), F.col("form"))).collect():
        text = texts[row.doc_id] if row.doc_id < 90 else ""
        assert (row.n_lines, row.form, row.prefix_chars, row.middle_chars, row.text) == by_hand(row.doc_id, text)
        assert row.back == text
    assert made.count() == len(texts) + 2 and infilling.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in infilling.fill_in_middle(docs, rate=0).collect()} == {"plain"}


def test_shared_passages_fall_into_the_same_chunks():
    draw = random.Random(7)
    passage = draw.randbytes(60_000)
    cut = [{t[a:b] for a, b in zip([0, *e], e)} for t in (passage, draw.randbytes(777) + passage) for e in [infilling.chunk_ends(t)]]
    assert len(cut[0] & cut[1]) >= len(cut[0]) - 2 > 10
    assert infilling.chunk_ends(b"") == [] and max(np.diff(infilling.chunk_ends(b"a" * 200_000), prepend=0)) <= infilling.LONGEST_CHUNK


def codes_by_hand(vectors: list[list[float]]) -> tuple[list, list, list]:
    whole = [[[math.floor(4096 * x) for x in v[p * len(v) // 8 : (p + 1) * len(v) // 8]] for p in range(8)] for v in vectors]
    books = [[list(w[p]) for w in whole[:16]] for p in range(8)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (away(part, books[p][e]), e))
    for _ in range(6):
        for p in range(8):
            own = defaultdict(list)
            for w in whole:
                own[nearest(p, w[p])].append(w[p])
            for e, members in own.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members)]
    codes = [[nearest(p, w[p]) for p in range(8)] for w in whole]
    return books, codes, [sum(away(w[p], books[p][c[p]]) for p in range(8)) for w, c in zip(whole, codes)]


@pytest.mark.parametrize("rows", [200, 5])
def test_codes_match_brute_force(spark, rows, scratch):
    draw = random.Random(8)
    vectors = [[draw.choice([draw.gauss(0, 0.2), 0.5, -0.25]) for _ in range(16)] for _ in range(rows)]
    vectors[3:9] = [vectors[3]] * len(vectors[3:9])
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 15 + [None], 1), (903, [float("nan")] * 16, 1), (-1, [float("inf")] * 16, 1), (904, [1.0] * 8, 1)]
    kept = [(n, v, None if n % 7 == 0 else n % 3) for n, v in enumerate(vectors)]
    table = spark.createDataFrame(kept + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    books, codes, errors = codes_by_hand(vectors)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    expected = [(n, "".join(f"{c:02x}" for c in codes[n]), errors[n], by_label[label], digest) for n, _, label in kept]
    assert sorted(map(tuple, jobs.compressed_vectors(spark, scratch).collect())) == expected
    found = codebooks.encode(table, np.array(books)).withColumn("near", codebooks.decoded(F.col("codes"), np.array(books)))
    assert all(r.near == [x / 4096 for p, c in enumerate(r.codes) for x in books[p][c]] for r in found.collect())


def test_codes_of_no_vectors(spark, scratch):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    assert jobs.compressed_vectors(spark, scratch).count() == 0
