"""Text operators against plain versions of the same definitions, on invented texts and odd rows."""

import collections
import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import bpe, contamination, language, line_dedup, parity_join, resampling, secrets, url_rules, winnowing
from ledgerline.llm.backoff import backoff_scores
from ledgerline.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string"
SPACES = " \t\n\v\f\r"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


@pytest.fixture(scope="module")
def docs(spark, texts):
    extra = F.lit("x")  # further columns, with names that the operators use themselves
    return spark.createDataFrame(texts, SCHEMA).repartition(4).withColumns({"node": extra, "line": extra, "n_lines": extra}).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizers_library(spark, docs, nothing, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(path)
    odd = ["aaaaaaa hahahahaha", "ΌΣΟΣ İstanbul ﬁ", "don't WE'LL", "a<|endoftext|>b", "x\x1cy\x85z", "각 é 123 ½ 日本"]
    more = spark.createDataFrame(list(enumerate(odd, 1000)), SCHEMA)
    got = bpe.encode_documents(docs.select("doc_id", "text").union(more), bpe.read_definition(spark, path), keep_ids=True)
    text = dict(texts) | dict(enumerate(odd, 1000))
    rows = got.collect()
    assert len(rows) == len(text)
    for r in rows:
        ids = known.encode(text[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded, r.n_tokens) == (ids, known.decode(ids, skip_special_tokens=False), len(ids))
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert bpe.encode_documents(nothing, bpe.read_definition(spark, path)).count() == 0


def test_repeated_lines_go_and_can_come_back(docs, nothing, texts):
    key = lambda line: lowered(line.strip(SPACES))
    holders = collections.defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (dict(texts)[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == r.doc_id]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0

    counts = lambda index: {tuple(r) for r in index.counts.collect()}
    first, later = docs.where("doc_id < 70"), docs.where("doc_id >= 70")
    index = line_dedup.LineIndex.build(first)
    both = index.insert(later)
    assert counts(both) == counts(line_dedup.LineIndex.build(docs))
    assert counts(both.delete(later.select("doc_id"))) == counts(index)


def test_cuckoo_filter_follows_deletions():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    held = CuckooFilter.sized_for(len(keys))
    for part in np.split(keys, 10):
        held.add(part)
    assert held.contains(keys).all() and held.contains(keys + np.uint64(1)).mean() < 0.001
    held.remove(keys[:1000])
    assert held.contains(keys[1000:]).all() and held.contains(keys[:1000]).mean() < 0.01


@pytest.mark.parametrize("n, percent, tile", [(3, 90, 1_000_000), (5, 80, 500)])
def test_no_link_between_near_copies_is_lost(docs, nothing, texts, monkeypatch, n, percent, tile):
    monkeypatch.setattr(parity_join, "TILE_SHINGLES", tile)
    sets = {}
    for doc_id, text in texts:
        w = words_of(text)
        sets[doc_id] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    reach = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and reach[a] != reach[b]:
                low, high = sorted((reach[a], reach[b]))
                reach = {d: low if r == high else r for d, r in reach.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in parity_join.near_duplicates(docs, n, percent).collect()}
    assert got == {d: (len(s), reach[d]) for d, s in sets.items()}
    assert parity_join.near_duplicates(nothing).count() == 0


def test_backoff_scores(docs, nothing, texts):
    found = {d: words_of(t) for d, t in texts}
    single = collections.Counter(w for v in found.values() for w in v)
    pairs = collections.Counter(p for v in found.values() for p in zip(v, v[1:]))
    triples = collections.Counter(p for v in found.values() for p in zip(v, v[1:], v[2:]))
    for r in backoff_scores(docs, block_words=5000).collect():
        v, score = found[r.doc_id], 0.0
        for i, w in enumerate(v):
            often = i and pairs[v[i - 1], w] >= 2
            share = pairs[v[i - 1], w] / single[v[i - 1]] if often else (0.4 if i else 1) * single[w] / single.total()
            if i > 1:
                seen = triples[v[i - 2], v[i - 1], w]
                share = seen / pairs[v[i - 2], v[i - 1]] if seen >= 2 else 0.4 * share
            score += math.log(share)
        assert r.n_words == len(v) and r.log_score == pytest.approx(score)
        assert (r.mean_log_score is None) == (not v)
    assert backoff_scores(nothing).count() == 0


def test_scores_keep_their_ids_next_to_a_null_id(spark):
    rows = spark.createDataFrame([(1 << 60 | 1, "a b"), (None, "a b c"), (7, "a")], SCHEMA).coalesce(1)
    assert {r.doc_id: r.n_words for r in backoff_scores(rows).collect()} == {1 << 60 | 1: 2, None: 3, 7: 1}


def test_winnowing_keeps_the_rightmost_smallest_hash():
    rng = random.Random(3)
    for _ in range(100):
        text = "".join(rng.choice("abé") for _ in range(rng.randint(1, 50)))
        gram, window = rng.randint(1, 6), rng.randint(1, 8)
        every = winnowing.winnow(text, gram, 1)[0].tolist()
        size, kept = min(window, len(every)), []
        for i in range(len(every) - size + 1):
            low = min(every[i : i + size])
            at = max(j for j in range(i, i + size) if every[j] == low)
            kept += [(low, at)] if (low, at) not in kept[-1:] else []
        hashes, places = winnowing.winnow(text, gram, window)
        assert list(zip(hashes.tolist(), places.tolist())) == kept
    assert winnowing.pack(*winnowing.winnow("")) == ""


def test_language_of_held_out_texts(spark, docs, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    models = language.fit_language_models(table.where("doc_id % 4 <> 0"))
    held_out = table.where("doc_id % 4 = 0 and lang is not null")
    got = language.identify_language(held_out, models).join(held_out, "doc_id")
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count()
    odd = {r.doc_id: r.lang_pred for r in language.identify_language(docs.where("doc_id >= 200"), models).collect()}
    assert [odd[d] for d in (200, 201, 202)] == ["und"] * 3 and odd[203] in models.names
    none = language.fit_language_models(table.where("false"))
    assert {r.lang_pred for r in language.identify_language(docs, none).collect()} == {"und"}


def test_quality_of_labelled_texts(spark, data_root, docs, nothing):
    table, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    got = resampling.classify_quality(table, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1 and toxic = 0"), "doc_id")
    assert got.where("selected = (quality = 1)").count() >= 0.95 * got.count()
    blank = labels.where("false")
    assert resampling.classify_quality(docs, blank).where("selected").count() == docs.count()
    assert resampling.classify_quality(nothing, labels).count() == 0


def test_toxic_text_is_left_out_though_well_written(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(300)]
    rows, labels = [], []
    for n in range(600):  # invented texts: every fifth insults, every seventh is junk
        words = rng.choices(vocabulary, k=rng.randint(40, 200))
        if n % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["blockhead", "dimwit"])
        rows.append((n, " ".join(w + "#$" for w in words) if n % 7 == 0 else " ".join(words)))
        labels.append((n, int(n % 7 > 0), int(n % 5 == 0)))
    labelled = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.selected for r in resampling.classify_quality(spark.createDataFrame(rows, SCHEMA), labelled).collect()}
    toxic, clean = ([got[n] for n in range(400, 600) if n % 7 and (n % 5 == 0) == t] for t in (True, False))
    assert sum(toxic) <= 0.05 * len(toxic) and sum(clean) >= 0.95 * len(clean)


def test_kth_largest_with_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "DIRECT_ROWS", 10)
    values = [(i, float(i % 7)) for i in range(500)]
    ranked = sorted(values, key=lambda r: (-r[1], r[0]))
    rows = spark.createDataFrame(values, "doc_id long, value double")
    for k in (1, 72, 100, 500):
        assert resampling.kth_largest(rows, "value", "doc_id", k) == (ranked[k - 1][1], ranked[k - 1][0])


def test_benchmark_passages_with_edits(spark, nothing):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=30))) for i in range(20)]
    rows = []
    for n in range(200):
        text = list(items[n % 20][1].upper() if n % 3 else items[n % 20][1].replace(" ", "\n "))
        for _ in range(n % 12):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        rows.append((n, " ".join(rng.choices(vocabulary, k=40)) + " " + "".join(text) + " " + rng.choice(vocabulary)))
    clean = [(1000 + n, " ".join(rng.choices(vocabulary, k=100))) for n in range(100)] + [(2000, None), (2001, "")]
    benchmark = spark.createDataFrame(items + [(99, None), (98, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_passages(spark.createDataFrame(rows + clean, SCHEMA), benchmark).collect()}
    planted = {(n, n % 20) for n in range(200)}
    assert got <= planted and len(got) >= 0.95 * len(planted)
    assert contamination.find_passages(nothing, benchmark).count() == 0


def test_secrets(spark, docs):
    # Made-up credentials, only for this test.
    made = ['secret=token: abcdefgh 😀 TOKEN="x" passwd : \'abc123+/=.\'', "AKIA" + "Q7" * 8 + " AKIA12 " + "0a" * 12, None, "key Zx9Qk3LmP0vB7nR2tY5w end"]
    plain = ["ordinary-words-in-a-name-2024", "International", "configuration_of_tables"] * 5
    rng = random.Random(2)
    drawn = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=24)) for _ in range(300)]
    samples = spark.createDataFrame([(v, False) for v in plain] + [(v, True) for v in drawn], "value string, secret boolean")
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(made)), SCHEMA), samples)
    got = {r[0]: r[1:] for r in found.select("doc_id", secrets.joined(F.col("base")), secrets.joined(F.col("spans"))).collect()}
    assert got[0][0] == "assign:35:55" and got[1][0] == "access:0:20,hex:28:52" and got[2] == ("", "")
    assert got[3] == ("", "random:4:24")
    assert "Python" not in found._jdf.queryExecution().toString()


def test_random_strings_are_told_from_names(spark, data_root, nothing):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    samples = secrets.labelled_strings(table)
    rng = random.Random(4)  # made-up keys, only for this test
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    names = ["configuration_of_tables_v2", "https-example-com-2024-report", "2024-01-01T00-00-00", "HTTP_RESPONSE_CODE_404",
             "getElementByIdentifier2", "en/articles/2024/01/how-to-cook-rice", "product-4711-blue-cotton-shirt"]
    rows = spark.createDataFrame(list(enumerate(keys + names)), SCHEMA)
    found = {r[0] for r in secrets.find_secrets(rows, samples).where("size(spans) > 0").select("doc_id").collect()}
    assert len(found & set(range(200))) >= 195 and len(found - set(range(200))) <= 1
    assert secrets.find_secrets(nothing).count() == 0


def test_url_rules(spark):
    rules = [url_rules.UrlRule("block", "net", "/"), url_rules.UrlRule("allow", "example.net", "/en/")]
    urls = {"http://WWW.Example.net/en/1?x": ("example.net/en/", "allow"), "https://a.net/de#y": ("net/", "block"),
            "http://a.net": (None, "allow"), "http://a.com/b.net/": (None, "allow"), "a.net/": (None, "allow"),
            "http://cheap.org/": (None, "block"), None: (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, rules, [url_rules.UrlRule("block", "*cheap*")]).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))
