"""Operators over whole tables, compared with brute force on small made-up rows."""

import base64
import hashlib
import random
import re

import pytest

from smogcast.llm import decontaminate, near_duplicates, passages, url_filter, warc
from smogcast.llm.components import components
from smogcast.session import scratch_dir

VOCABULARY = [f"w{i}" for i in range(3000)]


def words(rnd, n):
    return [rnd.choice(VOCABULARY) for _ in range(n)]


def edited(rnd, text, n):
    text = list(text)
    for _ in range(n):
        text[rnd.randrange(len(text))] = rnd.choice(VOCABULARY)
    return text


def shingles(text):
    found = re.findall(r"[a-z0-9]+", (text or "").lower())
    return frozenset(zip(*(found[i:] for i in range(5)))) if len(found) >= 5 else frozenset([tuple(found)] if found else [])


@pytest.mark.parametrize("block, block_shingles", [(512, 8_000_000), (7, 8_000_000), (512, 300)])
def test_similarity_classes_by_brute_force(spark, monkeypatch, block, block_shingles):
    monkeypatch.setattr(near_duplicates.in_block_pairs, "__defaults__", (block, None))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rnd = random.Random(4)
    texts = [" ".join(edited(rnd, base, rnd.choice([0, 0, 1, 2, 3]))) for copies, size in ((1, 60), (25, 60), (4, 150), (3, 6))
             for base in [words(rnd, size)] for _ in range(copies)]
    texts += ["", None, "a b", "A, b!", "one two three four"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, texts[1], 0), (3, texts[3], 0)]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
                if a != b:
                    links[i].add(b)
                    links[j].add(a)
    got = near_duplicates.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string, fp int")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = (None, 0) if r.doc_id is None else (root[r.doc_id], len(links[r.doc_id]))
        assert (r.class_id, r.n_links) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 40), (60, 50), (60, 45)] + [(100, i) for i in range(101, 130)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 40: 40, 45: 40, 50: 40, 60: 40, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages_are_found(spark):
    rnd = random.Random(5)
    shared, fuzzy = words(rnd, 51), words(rnd, 120)
    rows, planted = [], set()
    for i in range(60):
        text = words(rnd, rnd.randrange(200))
        if i % 5 == 0:
            text += shared + words(rnd, 20)
            planted.add(i)
        if i % 7 == 0:
            text = edited(rnd, fuzzy, 4) + text
            planted.add(i)
        rows.append((i, " ".join(text), 0))
    rows += [(60, None, 0), (61, "", 0), (None, rows[0][1], 0)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, pos int")).collect()
    assert {r.doc_id for r in got} == planted - {0}
    assert all(r.first_doc_id < r.doc_id and r.n_words >= 35 for r in got)


def test_passages_of_phrases_that_stood_elsewhere(spark):
    rnd = random.Random(8)
    rows, copies = [], set()
    for k in range(0, 1000, 10):
        shared = words(rnd, 60)
        rows += [(k + i, words(rnd, 20) + shared[a:a + 8] + words(rnd, 20)) for i, a in enumerate(range(0, 60, 16))]
        rows += [(k + i, words(rnd, rnd.randrange(60)) + shared + words(rnd, rnd.randrange(60))) for i in (5, 6)]
        copies.add(k + 6)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = passages.repeated_passages(table).collect()
    assert {r.doc_id for r in got} >= copies


def test_passages_of_fifty_words_are_found_wherever_they_end(spark):
    rnd = random.Random(9)
    rows = []
    for k in range(300):
        shared = words(rnd, 50 + k % 11)
        rows += [(2 * k + i, " ".join(words(rnd, rnd.randrange(60)) + shared + words(rnd, 1 + rnd.randrange(60)))) for i in (0, 1)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(1, 600, 2))
    assert all(r.first_doc_id == r.doc_id - 1 and 35 <= r.n_words for r in got)


def test_benchmark_items_inside_long_documents(spark):
    rnd = random.Random(6)
    items = [(i, " ".join(words(rnd, rnd.choice([15, 30, 60])))) for i in range(8)] + [(8, None), (9, "too short"), (None, "x " * 9)]
    rows = [(i, " ".join(words(rnd, 3000) + (edited(rnd, items[i % 8][1].split(), i % 3) if i < 24 else []))) for i in range(30)]
    rows += [(30, None), (31, ""), (32, items[0][1].upper() + "!!"), (32, items[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, h int")
    table = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i) for d, t in rows for i, u in items[:8]
            if len(shingles(t) & shingles(u)) >= 0.8 * len(shingles(u))}
    got = decontaminate.find_items(docs, table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) and len(want) > 8
    clean = decontaminate.drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in want}


@pytest.mark.parametrize("chunk", [1, 3, 1 << 20])
def test_archives_give_payloads_back(spark, chunk):
    html = ["x\r\ny", None, "", "\r\n", "a\r\n\r\n", "\r", "é" * 9 + "\r\n", "x\r\ny", "\n\r\n0\r\n\r\n", "abcd\r\nef\r\r\n\r\n"]
    rows = [(i, "http://a/ b\n" if i else None, h, 0) for i, h in enumerate(html)]
    path = scratch_dir(spark, "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), path, chunk=chunk)
    got = {r.record_id: r for r in warc.read_archives(spark, path).where("is_last").collect()}
    assert len(got) == len(rows)
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (h or ""))
        r = got[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))


def test_url_rules_and_model(spark):
    # Made-up addresses: shops with many parameters are blocked.
    good = [f"http://site{i}.example.org/en/{i}" for i in range(60)]
    bad = [f"http://shop{i}.example.org/p?id={i}&a=1&b=2&session={i}99182" for i in range(60)]
    labelled = spark.createDataFrame([(u, *parts(u), int(u in bad)) for u in good[:40] + bad[:40]], "url string, host string, path string, blocked int")
    model = url_filter.UrlModel(labelled)
    held_out = spark.createDataFrame([(u, *parts(u)) for u in good[40:] + bad[40:]], "url string, host string, path string")
    rows = model.block_probability(held_out).collect()
    assert sum((r.p_block >= 0.5) == (r.url in bad) for r in rows) >= 0.9 * len(rows)

    urls = [None, "no scheme", "http://Example.NET/en/x", "http://a.example.net/de/", "http://notexample.com/de/", "http://example.com/de/?q"]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in judged] == [None, None, "example.net/en/", "net/", None, "example.com/de/"]
    assert [judged[i].verdict for i in (2, 3, 5)] == ["allow", "block", "block"]
    assert (judged[2].host, judged[2].path, judged[0].host) == ("example.net", "/en/x", "")


def test_suffix_shares_count_all_labelled_urls(spark):
    # Made-up addresses: every URL of a shop is blocked.
    urls = [f"http://{kind}{i % 9}.{kind}/{i}" for i in range(90) for kind in ("shop", "news")]
    labelled = spark.createDataFrame([(u, *parts(u), int("shop" in u)) for u in urls], "url string, host string, path string, blocked int")
    model = url_filter.UrlModel(labelled, max_urls=6)
    shares = {r.suffix2: r.suffix2_rate for r in model.rates["suffix2"].collect()}
    assert shares == {f"{kind}{i}.{kind}": pytest.approx((10 * (kind == "shop") + 2.5) / 15) for i in range(9) for kind in ("shop", "news")}


def parts(url):
    host, slash, path = url.split("://")[1].partition("/")
    return host, slash + path.partition("?")[0]
