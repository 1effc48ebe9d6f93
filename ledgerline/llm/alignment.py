"""How the tokens of two tokenizers cover the same text.

Both tokenizers spell a text completely, so their tokens can be laid side by
side by byte offset. Where both end a token, a group ends; tokens whose bytes
overlap are linked. The corpus then tells how usual each linked pair of ids
is, which shows the counterpart of a token in the other vocabulary.

Most groups are one token that both vocabularies have. An array from each id
of the first tokenizer to the id with the same bytes in the second one is made
beforehand, and links that follow it are counted in a vector as long as the
vocabulary. Only the other pairs are rows that Spark shuffles.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import byte_alphabet
from ledgerline.llm.tables import map_batches, same_plan, saved

#: How the byte-level tokenizer cuts a text into words before it merges bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_FOUND = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
    " same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"
)


class TokenizerPair:
    """Two tokenizers, the bytes of their tokens, and the tokens they share.

    ``definition`` is the content of a byte-level BPE file, ``model`` that of
    a model of word pieces with bytes for unknown characters.
    """

    def __init__(self, definition: str, model: bytes):
        spec = json.loads(definition)
        special = {t["content"] for t in spec["added_tokens"]}
        vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        if [vocab[left + right] for left, right in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("expected token ids in the order of the merges")
        value = {shown: byte for byte, shown in enumerate(byte_alphabet())}
        ranks = {bytes([value[c] for c in token]): i for token, i in vocab.items()}
        self.a = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        ids = {token: i for i, token in enumerate(self.b_bytes)}
        self.same = np.array([ids.get(token, -1) for token in self.a_bytes])
        n, m = map(range, (len(self.a_bytes), len(self.b_bytes)))
        self.written = pa.array([f"{i}{end}" for ids, ends in ((n, ",|"), (m, ",;")) for end in ends for i in ids], pa.large_string())

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a space and the text; none if one of the tokenizers does not give the text back."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        spelled = b" " + text.encode()
        whole = b"".join([self.a_bytes[i] for i in a]) == spelled and b"".join([self.b_bytes[i] for i in b]) == spelled
        return (a, b) if whole else ([], [])

    def align(self, encoded: list[tuple[list[int], list[int]]]) -> dict[str, pa.Array]:
        """Groups and links of some texts, as columns with one value for each text."""
        n_a, n_b = (np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1))
        a, b = (np.array([i for pair in encoded for i in pair[side]], np.int64) for side in (0, 1))
        ends_a, ends_b = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        text_ends = np.concatenate([[0], ends_a])[n_a.cumsum()]
        groups, cuts = np.intersect1d(ends_a, ends_b, assume_unique=True), np.union1d(ends_a, ends_b)

        def each_text(ends: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)

        # Each stretch between neighbouring cuts lies in one token of either side: that is a link.
        left, right = a[np.searchsorted(ends_a, cuts)], b[np.searchsorted(ends_b, cuts)]
        text = np.repeat(np.arange(len(encoded)), each_text(cuts))
        shared = self.same[left] == right
        same, same_times = self._distinct(text[shared], left[shared], len(self.a_bytes), len(encoded), pa.int32())
        pair = left * len(self.b_bytes) + right
        pairs, pair_times = self._distinct(text[~shared], pair[~shared], len(self.a_bytes) * len(self.b_bytes), len(encoded), pa.int64())
        columns = {"n_a": n_a, "n_b": n_b, "n_groups": each_text(groups), "n_links": each_text(cuts)}
        digests = self._digests(a, b, ends_a, ends_b, groups, n_a + n_b)
        return {k: pa.array(v) for k, v in columns.items()} | {
            "groups_sha256": pa.array(digests, pa.string()), "same": same, "same_times": same_times, "pairs": pairs, "pair_times": pair_times
        }

    @staticmethod
    def _distinct(text: np.ndarray, values: np.ndarray, below: int, n_texts: int, kind: pa.DataType) -> tuple[pa.Array, pa.Array]:
        """Distinct values of each text and how often it has them, as two list columns."""
        found, times = np.unique(text * below + values, return_counts=True)
        offsets = pa.array(np.searchsorted(found, np.arange(n_texts + 1) * below), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(found % below, kind)), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))

    def _digests(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        of_a, of_b = np.searchsorted(groups, ends_a), np.searchsorted(groups, ends_b)
        upto_a, upto_b = np.searchsorted(ends_a, groups) + 1, np.searchsorted(ends_b, groups) + 1
        order = np.empty(len(a) + len(b), np.int64)
        n, m = len(self.a_bytes), len(self.b_bytes)
        order[np.arange(len(a)) + np.concatenate([[0], upto_b])[of_a]] = a + n * (groups[of_a] == ends_a)
        order[np.arange(len(b)) + upto_a[of_b]] = 2 * n + b + m * (groups[of_b] == ends_b)
        _, offsets, data = self.written.take(pa.array(order)).buffers()
        at = np.frombuffer(offsets, np.int64)[np.concatenate([[0], sizes.cumsum()])] if len(order) else np.zeros(len(sizes) + 1, np.int64)
        view = memoryview(data) if len(order) else memoryview(b"")
        return [hashlib.sha256(view[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(at[:-1], at[1:])]


_pairs: dict[int, TokenizerPair] = {}


def _tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """Built once for each worker process."""
    key = hash((definition, model))
    if key not in _pairs:
        _pairs[key] = TokenizerPair(definition, model)
    return _pairs[key]


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a word-piece model; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as f:
        return f.read()


def align_texts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Groups and distinct links of every whole text, with a number for each ``row``."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizer_pair(*shared.value)
        for batch in batches:
            found = tokenizers.align([tokenizers.encode(text.as_py()) for text in batch.column(2)])
            yield pa.RecordBatch.from_pydict({"row": batch.column(0), "doc_id": batch.column(1)} | found)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, run, _FOUND)


def count_shared(found: DataFrame, vocabulary: int) -> DataFrame:
    """How many texts link each id ``a`` to its counterpart with the same bytes.

    Every task counts in one vector and passes on its values above 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            texts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=vocabulary)
        seen = np.flatnonzero(texts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(texts[seen])], ["a", "texts"])

    return map_batches(found.select("same"), run, "a long, texts long").groupBy("a").agg(F.sum("texts").alias("texts"))


def align_tokenizers(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How two tokenizers cut every whole ``text``, and how usual their links are.

    Returns one row for each row of ``docs``: ``doc_id``; the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links; ``n_best``, the links whose
    pair of ids no other pair with the same first id surpasses in texts;
    ``count_sum``, the texts of every link's pair added up; and
    ``groups_sha256``, a digest of the groups. A text that is null or empty, or
    that one of the tokenizers does not give back in full, has no tokens: all
    numbers are 0 and the digest is ''. Repeated rows count each; an empty table
    gives an empty result; other columns are ignored.
    """
    tokenizers = _tokenizer_pair(definition, model)
    n_a, n_b = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
    found = saved(align_texts(docs, definition, model), "aligned")

    # Neither side of these two has more rows than the first vocabulary has ids.
    shared_texts = {r["a"]: r["texts"] for r in count_shared(found, n_a).collect()}
    pairs = saved(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts")), "linked-pairs")
    most = pairs.groupBy(F.expr(f"pair div {n_b}").alias("a")).agg(F.max("texts").alias("texts")).collect()
    texts, best = np.zeros(n_a, np.int64), np.zeros(n_a, np.int64)
    texts[list(shared_texts)] = list(shared_texts.values())
    best[[r["a"] for r in most]] = [r["texts"] for r in most]
    vectors = docs.sparkSession.sparkContext.broadcast((texts, np.maximum(texts, best)))

    def rate_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, best = vectors.value
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in (0, 1))
            text = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(0).offsets.to_numpy()))
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], text, times * (texts[ids] == best[ids]))
            np.add.at(sums[1], text, times * texts[ids])
            yield pa.RecordBatch.from_arrays([*map(pa.array, sums), *batch.columns[2:]], names)

    def rate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, texts = (batch.column(c).to_numpy() for c in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts == vectors.value[1][pair // n_b])], ["pair", "texts", "best"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    names = ["same_best", "same_sum", *kept]
    types = {f.name: f.dataType.simpleString() for f in found.schema}
    rated = map_batches(
        found.select("same", "same_times", *kept), rate_shared, "same_best long, same_sum long, " + ", ".join(f"{c} {types[c]}" for c in kept)
    )
    links = found.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("link")).select("row", "link.*").withColumnRenamed("pairs", "pair")
    links = links.join(same_plan(map_batches(pairs, rate_pairs, "pair long, texts long, best boolean")), "pair")
    times = F.col("pair_times").cast("long")
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), times).otherwise(0)).alias("pair_best"), F.sum(times * F.col("texts")).alias("pair_sum"))

    def total(what: str) -> Column:
        return F.col(f"same_{what}") + F.coalesce(F.col(f"pair_{what}"), F.lit(0))

    out = rated.join(same_plan(sums), "row", "left")
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", total("best").alias("n_best"), total("sum").alias("count_sum"), "groups_sha256")
