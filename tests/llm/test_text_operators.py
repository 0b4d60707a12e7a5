"""Text operators against brute force, exact round trips and small odd tables."""

import base64
import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict
from io import BytesIO

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starlane.llm import components, decontamination, extraction, language, mixing, neighbours, sharding, simhash, toxicity, url_rules, warc

DOCS = "doc_id long, text string, source string, lang string, spans string"
#: Invented rows: blank, null, repeated and foreign texts, and a column that is named like a result.
ODD = [
    (1, "The quick brown fox", "a", "en", "mine"),
    (2, None, "a", "en", "mine"),
    (3, "", None, None, "mine"),
    (4, " \n\t ", None, "en", None),
    (5, "The quick brown fox", "b", "en", "mine"),
    (5, "The quick brown fox", "b", "en", "mine"),
    (6, "12 34 !!", "b", "de", "mine"),
    (None, "漢字 か な", None, "ja", "mine"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def words(seed: int, n: int, vocabulary: int = 50) -> list[str]:
    return [f"w{random.Random(seed * 10_000 + i).randrange(vocabulary)}" for i in range(n)]


def test_components_match_union_by_hand(spark):
    edges = [(1, 2), (3, 2), (4, 4), (9, 8), (8, 7), (None, 5)] + [(i, i + 1) for i in range(100, 160)]
    found = components.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert dict(map(tuple, found.collect())) == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7} | {i: 100 for i in range(100, 161)}


def test_fm_index_finds_every_occurrence():
    random.seed(3)
    codes = np.array([random.choice([0, 1, 2, 3]) for _ in range(2000)] + [0])
    index = decontamination.FMIndex(codes, vocabulary=3, rate=8)
    for phrase in ([1], [2, 3], [1, 1, 2], [3, 2, 1, 3]):
        low, high = index.search(np.array([phrase]))
        got = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert got == [i for i in range(len(codes)) if codes[i : i + len(phrase)].tolist() == phrase]


def test_items_that_share_a_preamble(spark):
    # made up: 1,000 items that begin alike, and documents that quote the beginning or a whole item
    preamble = " ".join(words(1, 13))
    items = [(n, f"{preamble} item{n} asks {' '.join(words(n, 9))}") for n in range(1000)]
    texts = [(d, f"x {preamble} y" if d % 2 else f"x {items[d][1]} y") for d in range(300)]
    blocks = list(decontamination.phrase_blocks(spark.createDataFrame(items, "item_id long, text string"), 10, "item_id", "text", 10**6))
    assert len(blocks) == 1 and max(map(len, blocks[0].owners)) == 1000
    docs = [text.lower().encode().split() for _, text in texts]
    assert len(list(decontamination._hits(docs, blocks[0], 16))) < 300 * 20
    found = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        size = 13 if row.doc_id % 2 else len(items[row.doc_id][1].split())
        assert [(s.first, s.last) for s in row.spans] == [(1, 1 + size)] and row["items"] == sorted(str(n) for n in range(1000))


@pytest.mark.parametrize("block_words", [10_000, 30])
def test_passages_match_brute_force(spark, block_words):
    items = [(n, " ".join(words(n, 3 + 4 * n, 30))) for n in range(6)] + [(90, None), (91, "--"), (92, "w1")]
    texts = [(d, ". ".join(w.upper() for w in words(d + 50, 80, 40)) + "\né " + (items[d % 6][1] if d % 2 else "")) for d in range(20)]
    found = decontamination.find_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        window=5, shard_words=200, block_words=block_words,
    )
    windows = defaultdict(set)
    for name, text in items:
        own = re.findall(r"\w+", text or "")
        for i in range(max(1, len(own) - 4) if own else 0):
            windows[tuple(own[i : i + 5])].add(str(name))
    for row in found.collect():
        text = dict(texts)[row.doc_id].lower()
        own, hit, names = re.findall(r"\w+", text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if owners := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= owners
        assert row.n_words == len(own) and row["items"] == sorted(names)
        assert {i for s in row.spans for i in range(s.first, s.last)} == hit
        raw = text.encode()
        assert [re.findall(r"\w+", raw[s.start : s.stop].decode()) for s in row.spans] == [own[s.first : s.last] for s in row.spans]


def test_passages_of_odd_rows_and_cut_texts(spark, odd_docs):
    items = spark.createDataFrame([(1, "quick brown"), (2, None)], "item_id long, text string")
    found = decontamination.find_passages(odd_docs, items)
    cut = found.select("doc_id", decontamination.text_without(F.col("text"), F.col("spans"))).collect()
    assert [tuple(r) for r in cut if r.doc_id in (1, 2, 3, 5)] == [(1, "The \n fox"), (2, None), (3, ""), (5, "The \n fox"), (5, "The \n fox")]
    assert found.where("n_words > 0").count() == 5
    assert decontamination.find_passages(odd_docs, items.limit(0)).where("size(spans) > 0").count() == 0
    assert decontamination.find_passages(odd_docs.limit(0), items).count() == 0


def slow_fingerprint(text: str) -> int:
    own = (text or "").lower().split()
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]), 42) for i in range(max(1, len(own) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_rows", [4096, 20])
def test_near_links_join_all_that_are_near(spark, bucket_rows):
    random.seed(5)
    values = [random.getrandbits(64) for _ in range(150)]
    values += [values[0] ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(80)]
    values += [v ^ 0b11110000 for v in values[1:30]]
    values = list(dict.fromkeys(values))
    rows = spark.createDataFrame([(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(values)], "node long, fingerprint long")
    links = simhash.near_links(rows, radius=4, bucket_rows=bucket_rows)
    got = dict(map(tuple, components.connected_components(links).collect()))
    group = list(range(len(values)))
    for a, x in enumerate(values):
        for b in range(a):
            if (x ^ values[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got.get(n, n) for n in range(len(values))] == group


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs.where("doc_id is not null"))
    assert Counter(map(tuple, found.select("doc_id", "component_id").collect())) == Counter([(1, 1), (5, 1), (5, 1), (2, 2), (3, 2), (4, 2), (6, 6)])
    for row in found.join(odd_docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        assert row.fingerprint % (1 << 64) == slow_fingerprint(row.text)
    assert sorted(r.doc_id for r in simhash.keep_first_of_each(odd_docs.where("doc_id > 0"), found).collect()) == [1, 2, 6]
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, odd_docs):
    kept = simhash.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 6, None])
    rows = [(7, "one two three"), (7, "one two three"), (7, "another text"), (None, "one two three"), (None, "no id"), (None, "no id")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, "another text"), (7, "one two three"), (None, "no id")]
    assert simhash.one_of_each(odd_docs.limit(0)).count() == 0


def test_mix_meets_targets(spark):
    random.seed(1)
    docs = [(i, " ".join(["x"] * random.choice([0, 1, 5, 30, 200])), random.choice(["a", "b", "B", None])) for i in range(800)]
    frame = spark.createDataFrame(docs + [(900, "hot copy", "a")] * 2, "doc_id long, text string, source string")
    mix = mixing.mix_sources(frame, weights=(3, 1, 2), share=1.5, max_copies=2)
    totals = mix.join(frame.dropDuplicates(["doc_id"]), "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    assert mix.count() == 802 and len(totals) == 4
    assert sum(r.target for r in totals) == pytest.approx(1.5 * sum(r["size"] for r in totals))
    assert all(abs(r.taken - r.target) <= 2 and r.most <= 2 for r in totals)
    limits = {r.source: r.target / r["size"] for r in totals}
    assert limits["B"] == pytest.approx(2) and limits["a"] < 2
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, mixing.mix_sources(frame.repartition(3)).collect()))
    assert mixing.repeated(frame, mix).count() == mix.agg(F.sum("copies")).first()[0]


def test_mix_of_odd_rows(spark, odd_docs):
    mix = mixing.mix_sources(odd_docs)
    assert mix.count() == len(ODD) and mix.where("copies > 2 or copies < 0 or copies is null").count() == 0
    assert {r.doc_id for r in mixing.repeated(odd_docs, mix).collect()} >= {5}
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_cuts_are_as_even_as_order_allows():
    def least(sizes, shards):
        if shards == 1 or not sizes:
            return sum(sizes)
        return min(max(sum(sizes[:i]), least(sizes[i:], shards - 1)) for i in range(len(sizes) + 1))

    random.seed(4)
    for _ in range(40):
        sizes = [random.randrange(1, 30) for _ in range(random.randrange(1, 9))]
        cuts = sharding.contiguous_cuts(sizes, 4)
        runs = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
        assert sum(runs) == sum(sizes) and max(runs) == least(sizes, 4) == sharding.smallest_capacity(sizes, 4)


def test_shards_keep_equal_texts_together(spark, odd_docs):
    texts = [(i, f"text {i % 700} " * (i % 7 + 1)) for i in range(2100)] + [(5000 + i, "copied " * 20) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = sharding.shard_slots(docs, shards=8).collect()
    slots, where, sizes = defaultdict(list), defaultdict(set), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        where[dict(texts)[row.doc_id]].add(row.shard)
        sizes[row.shard] += row.size
    assert len(rows) == 3000 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    rest = sorted(sizes.values())[:-1]
    assert len(sizes) == 8 and max(rest) < 1.1 * min(rest)
    assert {r.doc_id: r.shard for r in sharding.assign_shards(docs, 8).collect()} == {r.doc_id: r.shard for r in rows}
    assert sharding.shard_slots(odd_docs).count() == len(ODD) and sharding.shard_slots(odd_docs.limit(0)).count() == 0


RULES = [("com", "/", "allow"), ("bad.com", "/x/", "block"), ("www.bad.com", "/x/", "allow"), ("net", "/es/", "block")]


def test_verdicts_reach_aliases(spark):
    pages = [
        (1, "http://A.bad.com/x/1?q", None),
        (2, "http://www.bad.com/x/1", '<link href="http://bad.com/x/9" rel=canonical>'),
        (3, "http://a.org/p#top", '<LINK rel="canonical" href="//b.net/es/1">'),
        (4, "http://a.org/q", '<meta http-equiv="refresh" content="0; url=/p">'),
        (5, "http://c.org", ""),
        (6, None, '<link rel="canonical" href="http://b.net/es/1">'),
        (7, "no address", None),
        (8, "http://d.org/?u=://e.net/es/", None),
        (9, "http://moved.org/", None),
        (9, "http://moved.org/", None),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("Rule", F.lit("mine"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    moves = spark.createDataFrame([("http://moved.org/", "http://a.org/q#x")], "src string, dst string")
    got = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(frame, rules, moves).collect()]
    assert sorted(got, key=str) == [
        (1, "a.bad.com", "/x/1", "bad.com/x/", "block"),
        (2, "www.bad.com", "/x/1", "www.bad.com/x/", "allow"),
        (3, "a.org", "/p", None, "block"),
        (4, "a.org", "/q", None, "block"),
        (5, "c.org", "", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "d.org", "/", None, "allow"),
        (9, "moved.org", "/", None, "block"),
        (9, "moved.org", "/", None, "block"),
    ]
    assert url_rules.judge_pages(frame.limit(0), rules).count() == 0


def test_verdicts_reach_other_spellings_of_an_address(spark):
    rules = spark.createDataFrame([("bad.com", "/x", "block")], "host string, path string, verdict string")
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://bad.com/x", link("HTTPS://Site.org/a")),
        (2, "https://site.org/a", link("https://Other.org")),
        (3, "https://other.org/", None),
        (4, "https://OTHER.org", None),
        (5, "https://site.org/A", None),
        (6, "https://other.org?q", None),
    ]
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3, 4} and len(found) == 6
    assert {r.page_id: (r.host, r.path) for r in found}[4] == ("other.org", "")


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "é" * 9000 + "\r\n\r\nWARC/1.1\r\n" * 3), (2, None, None), (3, "http://c", ""), (4, "http://d", "x" * 30_000), (5, "http://e", "x" * 30_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", segment_bytes=10_000, records_per_file=3)
    segments = warc.read_segments(spark, f"{scratch}/w")
    assert segments.where("type = 'continuation'").count() >= 4
    got = {int(r.page): r for r in warc.reassembled(segments).withColumn("page", warc.page_of(F.col("record_id"))).collect()}
    for page, _, html in pages:
        raw, first = (html or "").encode(), {3: 2, 5: 4}.get(page)
        row = got[page]
        assert (row.payload_bytes, row.digest) == (len(raw), "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert row.record_type == ("revisit" if first else "response") and (row.payload is None if first else bytes(row.payload) == raw)
        assert (row.refers_to is not None) == bool(first)
    with pytest.raises(Exception, match="lacks a segment"):
        warc.reassembled(segments.where("number <> 2")).collect()


def test_warc_parser_rejects_cut_records():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    stream = gzip.GzipFile(fileobj=BytesIO(gzip.compress(record * 2)))
    assert [b for _, b in warc.parse_records(stream)] == [b"hello"] * 2
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse_records(BytesIO(record[:-6])))


def test_language_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    apart = language.held_out(F.col("doc_id"), 4, 2)
    found = language.identify_language(docs, language.fit_centroids(docs.where(~apart)))
    right, total = found.where(apart & F.col("lang").isNotNull()).agg(F.sum((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert total > 200 and right >= 0.98 * total


def test_language_of_odd_rows(spark, odd_docs):
    found = language.identify_language(odd_docs.withColumn("Language", F.lit(1)), language.fit_centroids(odd_docs))
    got = {(r.doc_id, r.language, r.rejected) for r in found.collect()}
    assert got == {(1, "en", False), (2, "und", True), (3, "und", True), (4, "und", True), (5, "en", False), (6, "und", True), (None, "en", True)}
    untaught = language.identify_language(odd_docs, language.fit_centroids(odd_docs.limit(0)))
    assert {r.language for r in untaught.collect()} == {"und"}
    far = language.identify_language(spark.createDataFrame([("ξένο κείμενο",)], "text string"), language.fit_centroids(odd_docs.where("lang = 'en'")))
    assert far.first().rejected


PAGE = """<html><head><title>no</title><style>no{}</style></head><body><header>no</header><nav><ul><li><a href=x>no</a></ul></nav>
<div class="cookie-notice">no, this is the notice that you see on all of the pages of the site</div>
<article><header><h1>A title</h1></header><p>The first  part&nbsp;of the text is long enough &amp; is in the article<br>for all to see.
<p>Short one.</p><script>no("</p>")</script><ul><li><a href=y>no, all of this is a link</a></li></ul></article>
<form>no</form><section id="comments"><p>no, I am of the opinion that this is not at all what it was in the past</p></section>
<aside>no</aside><footer>&copy; no</footer>"""


def test_main_text_leaves_out_the_rest(spark):
    assert extraction.main_text(PAGE) == "A title\n\nThe first part of the text is long enough & is in the article for all to see.\n\nShort one."
    assert extraction.main_text("<p>Only a few words") == "Only a few words"
    rows = [(1, None), (2, ""), (3, "<nav>a</nav>"), (4, "<p>x &lt; y" + " z" * 100_000)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, html string").withColumn("Text", F.lit(0)))
    assert {r.page_id: len(r.text) for r in found.collect()} == {1: 0, 2: 0, 3: 0, 4: 200_005}


PROSE = "This is the text of the page, and it is long enough to be told from the rest."


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post has-sidebar"><p>{}</p></article>',
        '<article class="notice"><p>{}</p></article>',
        '<div class="no-sidebar"><p>{}</p></div>',
        '<div class="content-sidebar-wrap"><main><p>{}</p></main></div>',
        '<div class="elementor-widget elementor-widget-text-editor"><p>{}</p></div>',
        '<div class="widget Blog" id="Blog1"><div class="post hentry"><p>{}</p></div></div>',
        '<main><div class="widget"><article><p>{}</p></article><div class="related-posts"><article>no</article></div></div></main>',
        '<div class="sidebar"><article>no</article></div><article><p>{}</p><article class="comment">no</article></article>',
        '<div><p>{}</p></div><ol class="comment-list"><li class="comment"><article>no</article></ol>',
        '<div class="widget-area">no</div><p>{}</p><div id="site_footer">no</div><div class="ad-slot-1">no</div>',
    ],
)
def test_main_text_of_containers_by_their_names(page):
    assert extraction.main_text(page.format(PROSE)) == PROSE


@pytest.mark.parametrize(
    "text",
    [
        ["Длинный абзац статьи рассказывает о городе, его истории, людях, улицах, площадях и старых домах."] * 2,
        ["这是一篇关于城市历史的文章,介绍了古老的街道、广场和房屋。"] * 2,
        ["A short paragraph.", "And one more.", "The end."],
        ["Длинный абзац статьи рассказывает о городе, его истории, людях, улицах, площадях и старых домах.", "Коротко."],
    ],
)
def test_links_do_not_outweigh_the_main_text(text):
    page = "".join(f"<p>{part}</p>" for part in text)
    assert extraction.main_text(f"{page}<div><a>Home</a></div>") == "\n\n".join(text)
    assert extraction.main_text(f"<div><a>Home</a></div>{page}<div><a>Home</a></div>") == "\n\n".join(text)


@pytest.mark.parametrize(
    "page",
    [
        '<div><p class="ad">no<p>{}</div>',
        '<div><p class="ad">no<div>{}</div></div>',
        '<ul><li class="ad">no<ul><li>no</li></ul>no<li>{}</ul>',
        '<ul><li class="ad"><div>no<li>{}</ul>',
        '<dl><dt class="ad">no<dd>{}</dl>',
        '<table><tr><td class="ad">no<table><tr><td>no</td></tr></table>no<td>{}</table>',
        '<table><tr class="ad"><td>no<td>no<tr><td>{}</table>',
        '<table><thead class="ad"><tr><td>no<tbody><tr><td>{}</table>',
    ],
)
def test_main_text_after_left_out_end_tags(page):
    assert extraction.main_text(page.format(PROSE)) == PROSE


#: Made-up pages of plain containers, without a class or an element that tells what they are for.
PLAIN = """<div><a href=1>Home</a> <a href=2>News</a></div>
<div>We use cookies to make this site work for you and to see how it is used. <a href=3>Privacy</a></div>
<div><h1>{title}</h1>{article}</div>
<div>cheap flights, hotel deals, city breaks, last minute, car hire, beach resorts, family holidays, travel insurance, ski trips,
cruise offers, weekend tours, airport parking, train tickets, bus passes, travel guides, luggage, maps, cameras, passports</div>
<div><a href=4><h3>Ten more places</h3><p>Here is the list of the best places to see in the north, and of all the ways to get to them.</p></a></div>
<div>&copy; The owner of the site</div>"""
ARTICLES = {
    "A town": ["It is the oldest town of the valley, and most of the houses by the river are from the time of the first bridge."] * 3
    + ["It rained.", "Nobody minded."],
    "Город": ["Длинный абзац статьи рассказывает о городе, его истории, людях, улицах, площадях и старых домах."] * 9 + ["Коротко."],
    "城市": ["这是一篇关于城市历史的文章,介绍了古老的街道、广场和房屋。"] * 9 + ["很短。"],
}


@pytest.mark.parametrize("title", ARTICLES)
def test_passes_tell_main_text_without_names(title):
    article = "".join(f"<p>{part}</p>" for part in ARTICLES[title])
    assert extraction.main_text(PLAIN.format(title=title, article=article)) == "\n\n".join([title, *ARTICLES[title]])


@pytest.mark.parametrize(
    "page",
    [
        "<button>no</button><p>{}</p>",
        "<button><p>{}</p>",
        "<div><object>no</div><p>{}</p><object>no</object>",
        "<p>{}</p><button>no<button>no</button>",
        '<div style="color: red; display: none">no, this is not the text that you are to see on the page</div><p>{}</p>',
        '<p>{}</p><div class="comment__body">no, it is not at all as you say in the text of this page</div>',
        '<a name="top"><p>{}</p>',
        "<div><a href=1>no</div><p>{}</p>",
    ],
)
def test_main_text_beside_hidden_and_unclosed_parts(page):
    assert extraction.main_text(page.format(PROSE)) == PROSE


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 16))
    vectors[100:400] = vectors[100]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0]), (9004, [None] * 16), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, F.col("vec_id") % 50 == 0, k=5, leaf_rows=100)
    got = defaultdict(list)
    for row in found.orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    units, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query in range(0, 3000, 50):
        cosine = (units @ units[query]).round(12)
        best = sorted((-c, i) for i, c in enumerate(cosine) if i != query)[:5]
        hits += len({i for _, i in best} & {i for i, _ in got[query]})
        assert len(got[query]) == 5 and all(s == pytest.approx(units[i] @ units[query]) for i, s in got[query])
    assert hits >= 0.9 * 5 * 60
    assert [i for i, _ in got[150]] == [100, 101, 102, 103, 104]
    assert set(got) == set(range(0, 3000, 50))
    assert neighbours.nearest_neighbours(rows.where("vec_id in (0, 7)"), F.col("vec_id") == 0).count() == 1
    assert neighbours.nearest_neighbours(rows.limit(0), F.col("vec_id") == 0).count() == 0


def clustered(rows: int, clusters: int, width: int = 32) -> np.ndarray:
    random = np.random.default_rng(5)
    centres = random.standard_normal((clusters, width))
    vectors = centres[random.integers(0, clusters, rows)] + 0.15 * random.standard_normal((rows, width))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_search_of_clustered_vectors_saves_comparisons():
    units, k = clustered(20_000, 300), 5
    forest = neighbours.fit_forest(units[:5000], trees=8, depth=8)
    visits = neighbours.visits_needed(forest, units[:5000], k, recall=0.95)
    leaves, compared, hits = forest.leaves(units), 0, 0
    for query in range(10_000, 10_100):
        rows = [np.flatnonzero(leaves[tree] == leaf) for tree, leaf in forest.nearest_leaves(units[query], visits)]
        compared += sum(map(len, rows))
        hits += len(set(np.argsort(-(units @ units[query]))[: k + 1]) & {query, *np.concatenate(rows)}) - 1
    assert hits >= 0.9 * k * 100 and compared < 0.1 * len(units) * 100
    assert neighbours.visits_needed(neighbours.fit_forest(UNLIKE, 8, 6), UNLIKE, k, recall=0.95) is None


#: Vectors without any structure.
UNLIKE = np.random.default_rng(6).standard_normal((2000, 64))
UNLIKE /= np.linalg.norm(UNLIKE, axis=1, keepdims=True)


def test_one_tree_misses_no_neighbour():
    units = clustered(2000, 20, width=8)
    forest = neighbours.fit_forest(units, trees=1, depth=5)
    leaves, visited = forest.leaves(units)[0], 0
    for query in range(0, 2000, 40):
        near = np.argsort(-(units @ units[query]))[:6]
        found = {leaf for _, leaf in forest.nearest_leaves(units[query], 32, 2 - 2 * units[near[-1]] @ units[query] + 1e-9)}
        assert set(leaves[near]) <= found
        visited += len(found)
    assert visited < 0.5 * 32 * 50


def test_grammar_weighs_clauses():
    symbols = toxicity.Symbols(["idiot"])

    def weight(text):
        return sum(toxicity.clause_weight(map(symbols.__getitem__, part)) for part in [toxicity.TOKEN.findall(text)])

    assert weight("an idiot") == 1 and weight("you idiot") == 1.5
    assert weight("not an idiot") == pytest.approx(0.3) and weight("he said idiot") == 0.5
    assert weight("we will hurt you") == 2 and weight("thank you") == weight("it may hurt") == 0


def test_toxicity_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    apart = language.held_out(F.col("doc_id"), 3, 1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs.where(~apart))).where(apart)
    table = Counter((r.toxic, r.toxicity >= 0.7) for r in scored.select("toxic", "toxicity").collect())
    assert table[1, True] >= 0.88 * (table[1, True] + table[1, False])
    assert table[0, True] <= 0.01 * (table[0, True] + table[0, False])


def test_toxicity_of_odd_rows(spark, odd_docs):
    labelled = odd_docs.withColumn("toxic", F.lit(None).cast("int"))
    scored = toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labelled)).collect()
    assert len(scored) == len(ODD) and all(0 <= r.toxicity <= 1 for r in scored)
    assert toxicity.score_toxicity(odd_docs.limit(0), toxicity.fit_toxicity(odd_docs, labelled)).count() == 0
