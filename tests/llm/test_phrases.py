"""Collocations against a plain count of every phrase, on invented texts and odd rows."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import phrases
from ledgerline.llm.phrases import collocations


def plain(rows, min_count, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    total, counts = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(lower)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            total[lang or "und"] += len(words)
            for n in range(1, 6):
                counts.update((lang or "und", words[i : i + n]) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    inside = collections.defaultdict(int)
    for (lang, words), a in found.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                if j - i < len(words):
                    inside[lang, words[i:j]] = max(inside[lang, words[i:j]], a)
    ranked = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if inside[lang, words] < a:
            n = total[lang]
            cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, n, -score)
        for lang, all_found in ranked.items()
        for rank, (score, a, phrase, l, r, n) in enumerate(sorted(all_found)[:top], 1)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["the", "of", "Big", "apple", "new", "york", "é", "ran", "a", "b", "c", "don't"]
    weights = [30, 20, 3, 3, 2, 2, 2, 5, 4, 4, 4, 1]
    fixed = ["New York big apple", "the the the", "of the new york times", "all rights reserved by the"]
    found = []
    for i in range(400):
        words = [rng.choices(vocabulary, weights)[0] if rng.random() < 0.9 else rng.choice(fixed) for _ in range(rng.randrange(60))]
        found.append((("en", "fr", None, "en")[i % 4], "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words)))
    return found + [("en", None), ("en", ""), (None, " \n"), ("xx", "only once"), found[0], found[0]]


@pytest.mark.parametrize("min_count, top", [(4, 15), (10, 2000)])
def test_phrases_equal_the_plain_version(spark, rows, min_count, top):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"key": F.lit(1), "a": F.lit("x"), "n": F.lit(None)})
    found = collocations(docs.repartition(3), min_count, top)
    assert sorted(map(tuple, found.collect())) == plain(rows, min_count, top)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_of_a_rare_word_are_summed_in_few_tasks(spark):
    docs = spark.createDataFrame([("en", " ".join(f"rare w{i}" for i in range(500)))] * 3, "lang string, text string")
    words = phrases.count_words(docs)
    opened = phrases.filter_of(words.where("a = 1500"))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = phrases.count_phrases(docs, opened, phrases.filter_of(words), phrases.filter_of(words.where("false")), rare=True)
        got = found.select("a", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.a for r in got] == [3] * 500
    assert len({r.task for r in got}) <= phrases.TASKS_OF_A_WORD
