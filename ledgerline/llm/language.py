"""Language identification with character models of each language.

One interpolated Kneser-Ney model per language gives the probability of a
letter after the letters before it within a word. The n-grams of a model are
kept as sorted arrays of hashes with their probabilities, one pair of arrays
for each order. A text gets the language whose model needs the fewest bits per
letter (cross-entropy); the lead over the runner-up and the level seen on
training text calibrate the score and the rejection of foreign text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_batches

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
ORDER = 4
#: Documents that the model of one language is fitted on, at most about; chosen by a hash of their text.
TRAINING_DOCUMENTS = 12_000
REMEMBERED_WORDS = 300_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of character codes."""
    h = np.zeros(len(codes), dtype=np.uint64)
    for k in range(codes.shape[1]):
        h = (h ^ codes[:, k].astype(np.uint64)) * _MULTIPLIER
        h ^= h >> np.uint64(29)
    return h


def word_contexts(found: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``order`` codes ending at each letter and at each word's end, and the row's word.

    Code 0 stands for the space around a word.
    """
    pad = "\0" * (order - 1)
    joined = np.frombuffer((pad + ("\0" + pad).join(found) + "\0").encode("utf-32-le"), dtype=np.uint32)
    sizes = np.array([len(w) + 1 for w in found])
    rows = np.lib.stride_tricks.sliding_window_view(joined, order)
    of = np.repeat(np.arange(len(found)), sizes)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(of)) + of * (order - 1)
    assert len(rows) == begins[-1] + sizes[-1] + (len(found) - 1) * (order - 1)
    return rows[at], of


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney model: sorted n-gram hashes with values, by order."""

    grams: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    floor: float = 1e-6

    @classmethod
    def fit(cls, words: list[str], counts: np.ndarray, order: int) -> CharacterModel:
        rows, of = word_contexts(words, order)
        top, first, inverse = np.unique(gram_hash(rows), return_index=True, return_inverse=True)
        rows, count = rows[first], np.bincount(inverse, weights=counts[of])
        levels = []
        for n in range(order, 0, -1):  # lower orders count the distinct letters in front
            levels.append((rows[:, order - n :], count))
            if n > 1:
                _, first, inverse = np.unique(gram_hash(rows[:, order - n + 1 :]), return_index=True, return_inverse=True)
                rows, count = rows[first], np.bincount(inverse).astype(float)
        model = cls(floor=0.1 / max(1.0, levels[-1][1].sum()))
        for codes, count in reversed(levels):
            once, twice = np.sum(count == 1), np.sum(count == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            context, inverse = np.unique(gram_hash(codes[:, :-1]), return_inverse=True)
            total = np.bincount(inverse, weights=count)
            kinds = np.bincount(inverse)
            lower = model.probability(codes[:, 1:]) if codes.shape[1] > 1 else np.full(len(codes), model.floor)
            value = (count - discount) / total[inverse] + discount * kinds[inverse] / total[inverse] * lower
            grams = gram_hash(codes)
            ranked = np.argsort(grams)
            model.grams.append(grams[ranked])
            model.values.append(value[ranked])
            model.contexts.append(context)
            model.weights.append(discount * kinds / total)
        return model

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each row's last code after the codes before it."""
        width = codes.shape[1]
        out = np.full(len(codes), self.floor)
        for n in range(1, min(width, len(self.grams)) + 1):
            part = codes[:, width - n :]
            seen, at = _find(self.grams[n - 1], gram_hash(part))
            known, where = _find(self.contexts[n - 1], gram_hash(part[:, :-1]))
            out = np.where(known, out * self.weights[n - 1][where], out)
            out = np.where(seen, self.values[n - 1][at], out)
        return out


def _find(sorted_hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_hashes, wanted), len(sorted_hashes) - 1)
    return sorted_hashes[at] == wanted, at


@dataclass
class LanguageModels:
    """The models of all languages and the calibration of their scores."""

    names: list[str]
    models: list[CharacterModel]
    ceiling: np.ndarray  # bits per letter beyond which a text is foreign to a language
    memory: dict[str, int] = field(default_factory=dict)
    bits: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"memory": {}, "bits": []}

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language's model needs for each word: one row per word."""
        rows, of = word_contexts(words, len(self.models[0].grams))
        _, first, inverse = np.unique(gram_hash(rows), return_index=True, return_inverse=True)
        bits = [-np.log2(m.probability(rows[first])) for m in self.models]
        return np.stack([np.bincount(of, b[inverse], len(words)) for b in bits], axis=1)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each model, and the number of letters."""
        found = [LETTERS.findall(t.lower()) if t else [] for t in texts]
        if len(self.memory) > REMEMBERED_WORDS:
            self.memory.clear()
            self.bits.clear()
        fresh = list({w for words in found for w in words if w not in self.memory})
        if fresh:
            self.memory.update(zip(fresh, range(len(self.memory), len(self.memory) + len(fresh))))
            self.bits.append(self.word_bits(fresh))
            self.bits[:] = [np.concatenate(self.bits)]
        sums = np.zeros((len(texts), len(self.names)))
        letters = np.zeros(len(texts))
        for i, words in enumerate(found):
            if words:
                at = np.fromiter(map(self.memory.__getitem__, words), dtype=np.int64, count=len(words))
                sums[i] = self.bits[0][at].sum(axis=0)
                letters[i] = sum(map(len, words)) + len(words)
        return sums / np.maximum(letters, 1)[:, None], letters


def fit_language_models(
    docs: DataFrame, order: int = ORDER, max_documents: int = TRAINING_DOCUMENTS, reject_share: float = 0.001
) -> LanguageModels:
    """Fit one model per value of ``lang`` on a bounded sample of its labelled texts.

    Rows without ``lang`` or text are not used. Word counts are summed by
    Spark; what reaches the driver is the vocabulary of the sample, bounded by
    ``max_documents`` for each language. A language with fewer texts keeps them all. ``reject_share`` of the training texts lie beyond the
    level at which a text counts as foreign.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n_texts"))
    bucket = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    labelled = labelled.join(F.broadcast(sizes), "lang").where(bucket < F.lit(max_documents) / F.col("n_texts") * (1 << 40))
    found = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    counted = labelled.select("lang", found.alias("word")).where("word <> ''").groupBy("lang", "word").count()
    table = counted.toArrow().to_pandas().sort_values(["lang", "word"])
    names = sorted(table["lang"].unique())
    groups = [table[table["lang"] == name] for name in names]
    models = [CharacterModel.fit(list(g["word"]), g["count"].to_numpy(float), order) for g in groups]
    out = LanguageModels(names, models, np.zeros(len(names)))
    for k, g in enumerate(groups):  # words weighted by use stand for short texts
        bits = out.word_bits(list(g["word"]))[:, k] / (g["word"].str.len().to_numpy() + 1)
        ranked, use = np.argsort(bits), g["count"].to_numpy(float)
        share = np.cumsum(use[ranked]) / use.sum()
        out.ceiling[k] = bits[ranked][np.searchsorted(share, 1 - reject_share).clip(0, len(bits) - 1)]
    return out


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` (a learned language, or ``und`` where the
    text is null or has no letter), ``score`` between 0 and 1 (how far the best
    model leads; 0 for ``und``), ``bits_per_letter`` and ``foreign`` (the text
    fits none of the languages). Only ``text`` is looked at. Ties go to the
    name that sorts first. Models without any language give ``und`` throughout.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                if not learned.names:
                    nothing = pa.nulls(part.num_rows, pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([UNKNOWN] * part.num_rows), nothing.fill_null(0.0), nothing, nothing.cast(pa.bool_())],
                        ["doc_id", "lang_pred", "score", "bits_per_letter", "foreign"],
                    )
                    continue
                entropy, letters = learned.entropies(part.column(1).to_pylist())
                best = entropy.argmin(axis=1)
                lead = np.exp2(-(entropy - entropy.min(axis=1, keepdims=True)) * np.minimum(letters, 20)[:, None])
                known = letters > 0
                bits = entropy[np.arange(len(best)), best]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0),
                    "lang_pred": [learned.names[b] if k else UNKNOWN for b, k in zip(best, known)],
                    "score": np.where(known, 1 / lead.sum(axis=1), 0.0),
                    "bits_per_letter": pa.array(bits, mask=~known),
                    "foreign": pa.array(bits > learned.ceiling[best], mask=~known),
                })

    schema = "doc_id long, lang_pred string, score double, bits_per_letter double, foreign boolean"
    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, schema)
