"""Token alignment against a plain version that compares every pair of byte ranges."""

import collections
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.alignment import align_tokenizers, read_model
from ledgerline.llm.bpe import byte_alphabet, read_definition

ODD = ["<|endoftext|> and </s>", "  two  blanks ", "tab\tand\nline", "▁ lower line", "日本語 é é 😀", "0x41 <0x41>", "aaaaaaaaaaaa", " "]


def spans(tokens):
    at, out = 0, []
    for i, spelled in tokens:
        out.append((at, at + len(spelled), i))
        at += len(spelled)
    return out


@pytest.fixture(scope="module")
def tokens_of():
    tokenizers = pytest.importorskip("tokenizers")
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    value = {c: b for b, c in enumerate(byte_alphabet())}

    def tokens(text):
        if not text:
            return [], []
        a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        return (spans(a), spans(b)) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    return tokens


def test_alignment_equals_the_plain_version(spark, texts, tokens_of):
    rows = [(i, t[:3000] if t else t) for i, t in texts] + list(enumerate(ODD, 300)) + [(300, ODD[0])]  # one row twice
    aligned, counts = [], collections.Counter()
    for doc_id, text in rows:
        a, b = tokens_of(text)
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        counts.update(set(links))
        ends = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [
            ",".join(str(i) for _, e, i in a if begin < e <= end) + "|" + ",".join(str(i) for _, e, i in b if begin < e <= end)
            for begin, end in zip([0, *ends], ends)
        ]
        aligned.append((doc_id, len(a), len(b), links, groups))
    best = collections.Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    expected = [
        (doc_id, n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[0]] for k in links), sum(counts[k] for k in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, links, groups in aligned
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("x"), "pair": F.lit(1), "texts": F.lit(None)})
    found = align_tokenizers(docs.repartition(3), read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), read_model(spark))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(n_a == 0 and text for (_, n_a, *_), (_, text) in zip(expected, rows))


def test_no_texts(spark):
    definition = read_definition(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), definition, read_model(spark)).count() == 0
