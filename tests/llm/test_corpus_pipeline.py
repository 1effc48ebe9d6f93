"""A small made-up corpus goes through every stage; what each stage must do to it is known."""

import hashlib
import os
import random

import pytest
import tokenizers

import corpus_pipeline

NOTICE = "All rights reserved by the makers of this page"


def sentences(rng, words, n):
    return " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Good and bad texts of invented words, with a copy, a benchmark item and a line that two texts share."""
    rng = random.Random(3)
    plain, junk = ([f"{a}{b}{c}" for a in heads for b in "aeiou" for c in ends] for heads, ends in (("bdfglm", ("n", "r", "st", "lt")), ("qxzkwj", ("x", "zz", "qq", "k"))))
    texts = {i: sentences(rng, junk if i % 3 == 2 else plain, 12) for i in range(300)}
    item = sentences(rng, plain, 3)
    texts[31] = texts[30].replace(".", ";", 1)
    texts[60] = f"{texts[60]} {item} {texts[60][:80]}"
    texts[90] += "\n" + NOTICE
    texts[91] += f"\n  {NOTICE.upper()} "
    return texts, item


@pytest.mark.parametrize("with_length", [True, False])
def test_every_stage_takes_effect(spark, corpus, tmp_path, with_length):
    texts, item = corpus
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'en' lang", "'made up' source", "length(text) n_chars")
    docs = docs if with_length else docs.drop("n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 3 != 2), 0) for i in texts if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).cache()
        assert left.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in left.collect()}
    good = {i for i in texts if i % 3 != 2}
    assert len(good - seen["quality"].keys()) <= 4 and not seen["quality"].keys() - good
    assert seen["lines"][90] == texts[90] and seen["lines"][91] == texts[91].split("\n")[0]
    assert seen["lines"].keys() - seen["near duplicates"].keys() == {31}
    assert seen["near duplicates"].keys() - seen["benchmark"].keys() == {60}

    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in seen["benchmark"].items():
        ids = known.encode(text, add_special_tokens=False).ids
        want[i] = len(ids), hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert {r.doc_id: (r.n_tokens, r.decoded_sha256) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == want
