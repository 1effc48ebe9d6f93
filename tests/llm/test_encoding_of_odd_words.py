"""Words that are hard to encode: every character there is, and very long ones; what encoding leaves in memory."""

import gc
import os
import time
import unicodedata

import pyarrow as pa
import pytest

from ledgerline.llm.bpe import WordTokenizer, encode_documents, read_definition
from ledgerline.llm.tables import map_batches


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as f:
        return WordTokenizer(f.read())


def test_every_character_equals_the_tokenizers_library(encoder, path):
    known = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    for first in range(0, 0x40000, 0x4000):
        characters = [chr(c) for c in range(max(1, first), first + 0x4000)]
        # Characters that Python does not know yet are taken where new letters are added.
        characters = [c for c in characters if unicodedata.category(c) not in ("Cs", "Co") and (first < 0x20000 or unicodedata.category(c) != "Cn")]
        text = " ".join(f"x{c}1{c}" for c in characters)
        assert encoder.encode(text)[1] == " ".join(map(str, known.encode(text, add_special_tokens=False).ids)), hex(first)


def test_time_follows_the_length_of_a_word(encoder, path):
    known = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    seconds = []
    for n in (50_000, 100_000, 400_000):
        word = "abcde" * (n // 5)
        begin = time.process_time()
        ids = encoder.encode(word)[1]
        seconds.append(time.process_time() - begin)
        assert n > 100_000 or ids == " ".join(map(str, known.encode(word, add_special_tokens=False).ids))
    assert seconds[2] < 8 * seconds[1] + 1


def test_later_steps_find_no_tokenizer_in_memory(spark):
    docs = spark.range(64).selectExpr("id doc_id", "'some text' text").repartition(8)
    assert encode_documents(docs, read_definition(spark)).where("n_tokens = 2").count() == 64

    def tokenizers(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "WordTokenizer" for x in gc.get_objects())]})

    assert {r.n for r in map_batches(docs, tokenizers, "n long").collect()} == {0}


def test_a_known_word_is_not_encoded_again_for_its_capitals_or_signs(path):
    with open(path, encoding="utf-8") as f:
        encoder = WordTokenizer(f.read())
    words = ["".join("abdeginorst"[k // 11**i % 11] for i in range(5)) for k in range(130_000)]
    encode, searched = encoder.automaton.encode, []
    encoder.automaton.encode = lambda word: searched.append(word) or encode(word)
    first = encoder.encode(" ".join(words))
    assert len(searched) == len(words)
    assert encoder.encode(" ".join(map(str.capitalize, words))) == first
    assert encoder.encode(" ".join(f"{word}," for word in words))[0] == first[0] + len(words)
    assert len(searched) == len(words) + 1
