"""Places of fixed-form secrets against plain regular expressions, on the given texts and on a text with many."""

import os
import re
import time

import pytest

from ledgerline.llm.secrets import find_secrets

VALUE = r"[A-Za-z0-9+/_.=-]+"
FORMS = [
    ("assign", re.compile(rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})"""), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_fixed_forms_equal_plain_expressions(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
    found = {r.doc_id: r for r in find_secrets(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        want = sorted(
            (m.start(), rank, m.end(), kind) for rank, (kind, form, group, least) in enumerate(FORMS) for m in form.finditer(text) if len(m[group]) >= least
        )
        assert [tuple(s) for s in found[doc_id].base] == want
        more = [s for s in found[doc_id].spans if s.kind == "random"]
        assert len(found[doc_id].spans) == len(want) + len(more)
        assert all(s.stop <= a or b <= s.start for s in more for a, _, b, _ in want)


def test_time_follows_the_number_of_matches(spark):
    # Made-up digests, thousands in one text.
    samples = spark.createDataFrame([("aZ9xK2mQ", True), ("plain-name", False)], "value string, secret boolean")
    seconds = []
    for n in (4_000, 4_000, 16_000):
        docs = spark.createDataFrame([(1, " ".join(f"{i:032x}" for i in range(n)))], "doc_id long, text string")
        begin = time.time()
        assert len(find_secrets(docs, samples).first().base) == n
        seconds.append(time.time() - begin)
    assert seconds[2] < 8 * seconds[1] + 5


def test_no_texts(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
