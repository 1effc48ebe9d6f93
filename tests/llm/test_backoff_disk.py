"""How much disk scoring by n-gram counts takes, and which n-grams it counts."""

import random

import numpy as np

from ledgerline.llm.backoff import backoff_scores, countable_grams


def shuffle_bytes(spark) -> int:
    """Size of the shuffle files that this session has on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()))


def test_scores_take_little_disk(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(20_000)]
    often = [1 / (i + 10) for i in range(len(words))]
    texts = [(d, " ".join(rng.choices(words, often, k=400))) for d in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    before = shuffle_bytes(spark)
    scores = backoff_scores(docs)
    assert len(scores.collect()) == len(texts)
    assert shuffle_bytes(spark) - before < 16 * 400 * len(texts)


def test_triples_of_rare_pairs_are_not_counted():
    hashes, lengths = np.array([1, 2, 3, 4, 1, 2, 3], np.uint64), np.array([4, 3])
    pairs = np.array([0, 2, 2, 1, 0, 2, 2])
    assert countable_grams(hashes, lengths, 3, pairs, 2)[1].tolist() == [2, 6]
    assert countable_grams(hashes, lengths, 3, pairs, 1)[1].tolist() == [2, 3, 6]
