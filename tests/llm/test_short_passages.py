"""Benchmark items of few words."""

import random

import pytest

from ledgerline.llm.contamination import find_passages

SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("sizes, least", [((1, 2, 3, 5, 6, 8), 1.0), ((15, 18, 22), 0.95)])
def test_short_items_are_found_with_all_allowed_edits(spark, sizes, least):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(2000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=sizes[i % len(sizes)])) + "qrs") for i in range(60)]
    items.append((60, "漢字仮名交じり文の問題です"))
    rows = []
    for n in range(610):
        text = list(items[n % 61][1])
        for at in rng.sample(range(len(text)), len(text) // 10 if n % 2 else 0):
            text[at] = rng.choice("xyz")
        rows.append((n, " ".join(rng.choices(vocabulary, k=40)) + " " + "".join(text) + " " + rng.choice(vocabulary)))
    found = find_passages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(got & {(n, n % 61) for n in range(610)}) >= least * 610
