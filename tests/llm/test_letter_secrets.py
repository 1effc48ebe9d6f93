"""Random strings without digits."""

import os
import random
import string

from ledgerline.llm import secrets


def test_random_letters_are_told_from_long_words(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rng = random.Random(10)  # made-up keys, only for this test
    keys = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(200)]
    names = ["internationalisation", "Donaudampfschifffahrt", "configuration-of-tables", "responsibilities", "getElementByIdentifier"]
    rows = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string")
    found = secrets.find_secrets(rows, secrets.labelled_strings(table)).where("size(spans) > 0")
    got = {r.doc_id for r in found.select("doc_id").collect()}
    assert len([n for n in got if n < 200]) >= 190 and len([n for n in got if n >= 200]) <= 1
