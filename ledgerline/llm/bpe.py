"""Byte-pair encoding with an automaton compiled from the merge list.

The automaton reads tokens, and its state is the token read last. It starts
with the single bytes, any of which may follow any other. Every merge
``(u, v)`` then adds a gadget, in order:

* a new token ``uv`` that may stand after whatever ``u`` may stand after at
  that moment, and be followed by whatever may follow ``v``;
* the arc from state ``u`` on token ``v`` is cut, as that pair is now merged
  (for ``u = v`` also the arc on ``uu``: runs merge from the left).

A gadget copies arcs of earlier gadgets, so the finished table would repeat
itself tens of thousands of times. Only the gadgets are stored; an arc is
resolved through them when a word first needs it and is then kept in the
transition table. A word has exactly one path through the automaton that
spells it, and this path is its encoding.

Words come from the tokenizer file's own rules: canonical composition, lower
case, then runs of letters, single digits and runs of other signs. Decoding
emits the label of every arc, joined by a space.

Known words are kept as one short string each, with one character for each
token. Ids and labels are looked up for a whole batch of texts at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.tables import kept, map_batches

WORD_END = "</w>"
#: Words whose encoding a worker remembers, twice: once full, the memory becomes
#: the older one, from which words still in use are taken over.
REMEMBERED_WORDS = 240_000

#: White space as the tokenizer sees it; ``str.split`` would also split at U+001C to U+001F.
SPACE = regex.compile(r"\s+")
CONTROLS = regex.compile(r"[\x1c-\x1f]")

#: Arcs and windows that stay in the automaton's tables; they are resolved anew once these are full.
REMEMBERED_ARCS = 600_000
#: Characters by which the tokens at a place are remembered.
WINDOW = 6

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class MergeAutomaton:
    """Transitions between tokens, built from a vocabulary and ordered merges."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ids = vocab
        self.labels = {i: t for t, i in vocab.items()}
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        self.width = max(vocab.values(), default=0) + 1
        for at, (left, right) in enumerate(merges, 1):
            self._add_gadget(at, vocab[left], vocab[right], vocab[left + right])
        self.ends = {token.removesuffix(WORD_END): i for token, i in vocab.items() if token.endswith(WORD_END)}
        self.longest_end = max(map(len, self.ends), default=0)
        inner = [token for token in vocab if not token.endswith(WORD_END)]
        self.begun = {token[:size] for token in inner for size in range(1, len(token) + 1)}
        self.choices: dict[str, list[tuple[int, int]]] = {}
        self.windows: dict[str, list[tuple[int, int]]] = {}

    def _add_gadget(self, at: int, left: int, right: int, joined: int) -> None:
        self.born[joined] = at
        self.parts[joined] = (left, right)
        self.cut[left, right] = at
        if left == right:
            self.cut[left, joined] = at

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc from ``state`` on ``token``."""
        arc = state * self.width + token
        known = self.arcs.get(arc)
        if known is None:
            known = self.arcs[arc] = self._resolve(state, token)
        return known

    def _resolve(self, state: int, token: int) -> bool:
        moment = len(self.cut) + 1  # of the table as it stood then
        while True:
            if self.cut.get((state, token), moment + 1) <= moment:
                return False
            a, b = self.born.get(state, 0), self.born.get(token, 0)
            if a == b == 0:
                return True
            # The younger gadget copied this arc from an older one just before its own cut.
            if a > b:
                moment, state = a - 1, self.parts[state][1]
            elif b > a:
                moment, token = b - 1, self.parts[token][0]
            else:
                moment, state, token = a - 1, self.parts[state][1], self.parts[token][0]

    def _tokens_at(self, word: str, at: int) -> list[tuple[int, int]]:
        """Tokens that may stand at a place before the last token, with their lengths; the longest first.

        Mostly the next few characters settle which ones, and the answer is kept for them.
        """
        end, last = at, len(word) - 1
        while end < last and word[at : end + 1] in self.begun:
            end += 1
        start = word[at:end]
        found = self.choices.get(start)
        if found is None:
            found = self.choices[start] = [(self.ids[start[:k]], k) for k in range(len(start), 0, -1) if start[:k] in self.ids]
        if end - at < WINDOW - 1:
            self.windows[word[at : at + WINDOW]] = found
        return found

    def forget(self) -> None:
        """Empty the tables that grow with the words read."""
        self.arcs.clear()
        self.windows.clear()

    def encode(self, word: str) -> list[int]:
        """Token ids of one word given in the byte alphabet.

        Follows the longest arc first and steps back from dead ends; the one
        path that reads the whole word is found either way.
        """
        ends, windows, arcs, width, far = self.ends, self.windows, self.arcs, self.width, len(word) - self.longest_end
        path: list[int] = []
        steps: list[tuple[int, int, Iterator[tuple[int, int]]]] = []  # each token's place and state, and what else may stand there
        at, state = 0, -1
        while True:
            if at >= far:
                token = ends.get(word[at:])
                if token is not None and (state < 0 or arcs.get(state * width + token) or self.follows(state, token)):
                    path.append(token)
                    return path
            found = windows.get(word[at : at + WINDOW])
            left = iter(self._tokens_at(word, at) if found is None else found)
            while True:
                for token, size in left:
                    fits = state < 0 or arcs.get(state * width + token)
                    if fits is None:
                        fits = self.follows(state, token)
                    if fits:
                        break
                else:
                    if not path:
                        raise ValueError(f"no path spells {word!r}")
                    path.pop()
                    at, state, left = steps.pop()
                    continue
                break
            path.append(token)
            steps.append((at, state, left))
            at, state = at + size, token


class Memory:
    """Values made from words; those not used for long are forgotten."""

    def __init__(self) -> None:
        self.recent: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def learn(self, word: str, make: Callable[[str], str]) -> str:
        """The value of a word that is not among the recent ones."""
        found = self.older.get(word)
        if found is None:
            found = make(word)
        if len(self.recent) >= REMEMBERED_WORDS:
            self.older = self.recent.copy()
            self.recent.clear()
        self.recent[word] = found
        return found


class WordTokenizer:
    """A whole text's ids and decoded text, from a tokenizer file's contents."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("expected a BPE model with word ends")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        rules = tokenizers.Tokenizer.from_str(definition)
        self.normalise, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        pieces = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pieces["pattern"]["Regex"])
        self.alphabet = byte_alphabet()
        self.runs, self.words = Memory(), Memory()
        names = self.automaton.labels | {i: t for t, i in self.added.items()}
        self.labels = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        self.decimals = pa.array(map(str, range(len(self.labels))), pa.large_string())

    def _encode_piece(self, piece: str) -> str:
        spelled = piece if piece.isascii() else "".join([self.alphabet[b] for b in piece.encode()])
        if len(self.automaton.arcs) + len(self.automaton.windows) > REMEMBERED_ARCS:
            self.automaton.forget()
        return "".join(map(chr, self.automaton.encode(spelled)))

    def _encode_run(self, run: str) -> str:
        """Tokens of a run without white space, each as the character with its id.

        The character tables of the tokenizers library are newer than Python's,
        to which new letters are not printable; runs with such ones are left to
        the library's rules.
        """
        if not run.isprintable():
            return "".join([chr(i) for piece, _ in self.cut(self.normalise(run)) for i in self.automaton.encode(piece)])
        if run.isascii():
            run = run.lower()
        else:  # one capital at a time, without the rule for a final sigma
            run = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        known, learn, make = self.words.recent, self.words.learn, self._encode_piece
        pieces = [run] if run.isalpha() else self.pieces.findall(run)
        return "".join([known.get(piece) or learn(piece, make) for piece in pieces])

    def tokens(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        found: list[str] = []
        for k, part in enumerate(self.split_added.split(text) if self.split_added else [text]):
            if k % 2:
                found.append(chr(self.added[part]))
            else:
                runs = filter(None, SPACE.split(part)) if CONTROLS.search(part) else part.split()
                known, learn, make = self.runs.recent, self.runs.learn, self._encode_run
                found += [known.get(run) or learn(run, make) for run in runs]
        return np.frombuffer("".join(found).encode("utf-32-le", "surrogatepass"), np.int32)

    def joined(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Decimal ids and decoded text of every text, each joined by one space."""
        taken = pa.array(ids)
        decimals, labels = (pa.ListArray.from_arrays(bounds, names.take(taken)) for names in (self.decimals, self.labels))
        space = pa.scalar(" ", pa.large_string())
        return pc.binary_join(decimals, space), pc.binary_join(labels, space)

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, the decimal ids and the decoded text, each joined by one space."""
        ids = self.tokens(text)
        decimals, decoded = self.joined(ids, np.array([0, len(ids)], np.int32))
        return len(ids), decimals[0].as_py(), decoded[0].as_py()


def sha256(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string())


def encode_documents(docs: DataFrame, definition: str, keep_ids: bool = False) -> DataFrame:
    """Encode and decode the whole ``text`` of every row.

    ``definition`` is the content of a tokenizer file. Returns ``doc_id``,
    ``n_tokens`` and digests of the ids and of the decoded text; with
    ``keep_ids`` also ``ids`` (array) and ``decoded``. A null text is encoded
    as an empty one: no tokens. Other columns are ignored; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept("tokenizer", lambda: WordTokenizer(shared.value))
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
        for batch in batches:
            found = [tokenizer.tokens(text.as_py() or "") for text in batch.column(1)]
            ids = np.concatenate([np.empty(0, np.int32), *found])
            bounds = np.cumsum([0, *map(len, found)], dtype=np.int32)
            decimals, decoded = tokenizer.joined(ids, bounds)
            columns = [batch.column(0), pa.array(np.diff(bounds), pa.int64()), sha256(decimals), sha256(decoded)]
            if keep_ids:
                columns += [pa.ListArray.from_arrays(bounds, ids), decoded.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    schema = ENCODED + (", ids array<int>, decoded string" if keep_ids else "")
    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, schema)


def read_definition(spark: SparkSession, path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    The driver reads the file, so executors do not need it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()
