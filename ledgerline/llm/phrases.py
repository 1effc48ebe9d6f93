"""Collocations: phrases whose words stand together far more often than by chance.

The best phrases of each language are found by branch and bound. A phrase that
begins with a word of frequency f among n words cannot score above 1000 n / f,
however it goes on, so rare first words promise most. The search opens first
words in that order and lengthens their phrases word by word. Once a language
has its full number of phrases, the score of the last one is its floor, and
beginnings whose bound lies below it are never counted.

Each step reads the texts once. Filters of a fixed size tell the tasks which
beginnings are open; they may let some others through, whose counts are then
just as exact. Phrases are keys of 8 bytes for each word, its 64-bit hash, so
any part of a phrase is a part of its key.
"""

from __future__ import annotations

import functools
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.packed import Slice, mix, span_hashes, text_slices
from ledgerline.llm.tables import map_batches, saved

MAX_WORDS = 5
#: First words are opened in this order: rarer than one word in so many, then the next, then all.
OPENED = (1000, 100, 0)
#: Size of a filter: 8 MB, whatever it holds.
FILTER_BITS = 26
#: Tasks that add up the phrases of one rare first word, at most.
TASKS_OF_A_WORD = 4
#: Occurrences of phrases that a task adds up before it passes on their counts.
COUNTED_AT_ONCE = 2_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_APART = _BREAKS.copy()
_APART[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of some texts: their hashes, their piece of text, and where they stand."""

    def __init__(self, part: Slice):
        self.data = _LOWER[part.data]
        apart = _APART[self.data]
        fresh = np.ones(len(apart) + 1, bool)
        np.not_equal(apart[1:], apart[:-1], out=fresh[1:-1])
        fresh[part.offsets] = True
        cuts = np.flatnonzero(fresh)
        inside = ~apart[cuts[:-1]]
        self.starts, self.ends = cuts[:-1][inside], cuts[1:][inside]
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.piece = np.cumsum(_BREAKS[self.data])[self.starts] + np.searchsorted(part.offsets, self.starts, "right")

    def text(self, first: int, n: int) -> str:
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[first : first + n], self.ends[first : first + n])).decode()


def lengthened(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at the end."""
    return mix(hashes * np.uint64(0xA24BAED4963EE407) + words)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


@functools.lru_cache(maxsize=6)
def unpacked(bits: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits), np.uint8)


def filter_of(keys: DataFrame) -> bytes:
    """A filter that lets the phrases in ``key`` through, packed: one that lets few through is small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy()
            for size in np.unique(sizes):
                found = b"".join(batch.column(0).filter(pa.array(sizes == size)).to_pylist())
                words = np.frombuffer(found, np.uint64).reshape(-1, size // 8)
                hashes = words[:, 0].copy()
                for k in range(1, words.shape[1]):
                    hashes = lengthened(hashes, words[:, k])
                slots = _slots(hashes)
                bits = np.left_shift(np.uint64(1), (slots & 63).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slots >> 6), pa.array(bits)], ["place", "bits"])

    found = map_batches(keys.select("key"), run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(1 << FILTER_BITS - 6, np.int64)
    filled[found["place"].to_numpy()] = found["bits"].to_numpy()
    return zlib.compress(filled.tobytes(), 1)


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """Words of the texts (second column) of each language (first column)."""
    for lang in pc.unique(batch.column(0)).to_pylist():
        for part in text_slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
            yield lang, Words(part)


class Counts:
    """Occurrences of phrases of one language and length, added up now and then."""

    def __init__(self, lang: str):
        self.lang, self.size = lang, 0
        self.found: list[tuple[np.ndarray, ...]] = []

    def add(self, words: Words, hashes: np.ndarray, at: np.ndarray, n: int, asked: np.ndarray | bool) -> None:
        """Phrases of ``n`` words that begin at ``at``; where ``asked``, with a code for the words around them (0: none)."""
        codes = np.concatenate([[0], (words.hashes & np.uint64(0x7FFFFFFF) | np.uint64(1)).astype(np.int32), [0]])
        pieces = np.concatenate([[-1], words.piece, [-1]])
        before = np.where(asked & (pieces[at] == pieces[at + 1]), codes[at], 0)
        after = np.where(asked & (pieces[at + n + 1] == pieces[at + 1]), codes[at + n + 1], 0)
        self.found.append((hashes, words.hashes[at[:, None] + np.arange(n)], before, after))
        self.size += len(at)

    def summed(self) -> pa.RecordBatch:
        """One row for each phrase; a neighbour's code only if all its occurrences share it.

        Phrases with the same count and first word follow each other, as such rows compress better.
        """
        hashes, words, *around = map(np.concatenate, zip(*self.found))
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        keys = words[order[starts]]
        counts = np.diff(starts, append=len(hashes))
        sequence = np.lexsort((keys[:, 0], counts))
        keys = np.ascontiguousarray(keys[sequence])
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * keys.shape[1] * 8
        shared = []
        for codes in around:
            least, most = (f.reduceat(codes[order], starts) for f in (np.minimum, np.maximum))
            shared.append(pa.array(np.where(least == most, least, 0)[sequence], pa.int32()))
        key = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(keys)])
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(starts)), key, pa.array(counts[sequence]), *shared], ["lang", "key", "a", "before", "after"])


def _counted(
    docs: DataFrame, phrases_of: Callable[[Words], Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray | bool]]], by_first: bool = False
) -> DataFrame:
    """Sum what ``phrases_of(words)`` finds: ``lang``, ``key``, ``a`` and whether it is always part of one longer phrase.

    ``by_first`` keeps phrases with the same first word together on their way to
    the tasks that sum them, so that the word takes space once and not in every
    row. A frequent word would make such a task too large.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counts] = {}
        for batch in batches:
            for lang, words in by_language(batch):
                for n, at, hashes, asked in phrases_of(words):
                    if len(at):
                        counts.setdefault((lang, n), Counts(lang)).add(words, hashes, at, n, asked)
                if sum(one.size for one in counts.values()) >= COUNTED_AT_ONCE:
                    yield from (one.summed() for one in counts.values())
                    counts = {}
        yield from (one.summed() for one in counts.values())

    # The tasks have summed their phrases, so the rows go straight to where they are added up.
    found = map_batches(docs, run, "lang string, key binary, a long, before int, after int")
    dealt = [F.expr("substring(key, 1, 8)"), F.expr(f"crc32(key) % {TASKS_OF_A_WORD}")] if by_first else []
    found = found.repartition("lang", *(dealt or ["key"])).groupBy("lang", "key", *dealt)
    found = found.agg(F.sum("a").alias("a"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("before", "after") for f in (F.min, F.max)])
    held = " or ".join(f"(min_{c} = max_{c} and min_{c} <> 0)" for c in ("before", "after"))
    return found.select("lang", "key", "a", F.expr(f"length(key) < {8 * MAX_WORDS} and ({held})").alias("held"))


def count_words(docs: DataFrame) -> DataFrame:
    return _counted(docs, lambda words: [(1, np.arange(len(words.hashes)), words.hashes, False)])


def count_phrases(docs: DataFrame, opened: bytes, frequent: bytes, wanted: bytes, rare: bool = False) -> DataFrame:
    """Count the phrases that lengthen an opened one by a frequent word, and the wanted ones.

    Only for wanted phrases ``held`` says whether they are always part of one
    longer phrase: most phrases turn out rare, and their rows stay small.
    ``rare`` tells that all opened phrases are rare words.
    """
    filters = docs.sparkSession.sparkContext.broadcast((opened, frequent, wanted))

    def phrases_of(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        opened, frequent, wanted = map(unpacked, filters.value)
        hashes = shorter = words.hashes
        usual = has(frequent, words.hashes)
        for n in range(2, MAX_WORDS + 1):
            size = len(words.hashes) - n + 1
            if size <= 0:
                return
            hashes = lengthened(hashes[:size], words.hashes[n - 1 :])
            whole = np.flatnonzero((words.piece[n - 1 :] == words.piece[:size]) & usual[n - 1 :] & usual[:size])
            asked = has(wanted, hashes[whole])
            picked = asked | has(opened, shorter[whole])
            yield n, whole[picked], hashes[whole[picked]], asked[picked]
            shorter = hashes

    return _counted(docs, phrases_of, by_first=rare)


def spelled(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The words (``phrase``) of every ``key``, as the texts have them."""
    chosen = docs.sparkSession.sparkContext.broadcast(filter_of(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[int]] = defaultdict(set)
        for batch in batches:
            rows = []
            for lang, words in by_language(batch):
                hashes = words.hashes
                for n in range(2, MAX_WORDS + 1):
                    size = max(0, len(words.hashes) - n + 1)
                    hashes = lengthened(hashes[:size], words.hashes[n - 1 :])
                    at = np.flatnonzero((words.piece[n - 1 :] == words.piece[:size]) & has(unpacked(chosen.value), hashes))
                    found, first = np.unique(hashes[at], return_index=True)
                    for h, i in zip(found.tolist(), at[first].tolist()):
                        if h not in known[lang]:
                            known[lang].add(h)
                            rows.append((lang, words.hashes[i : i + n].tobytes(), words.text(i, n)))
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "key", "phrase"), r)) for r in rows], _SPELLED)

    found = map_batches(docs, run, "lang string, key binary, phrase string").groupBy("lang", "key").agg(F.min("phrase").alias("phrase"))
    return keys.join(found, ["lang", "key"])


_SPELLED = pa.schema([("lang", pa.string()), ("key", pa.binary()), ("phrase", pa.string())])


def score_phrases(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: ``l``, ``r``, ``n`` and ``score``.

    ``missing`` lists parts whose counts are not known yet; the score is then not final.
    """
    known = words.select("lang", "key", "a").union(phrases.select("lang", "key", "a"))
    cuts = phrases.join(totals, "lang").withColumn("cut", F.explode(F.expr("sequence(1, length(key) div 8 - 1)")))
    cuts = cuts.withColumns({"first": F.expr("substring(key, 1, 8 * cut)"), "rest": F.expr("substring(key, 8 * cut + 1)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("key").alias(part), F.col("a").alias(count)), ["lang", part], "left")

    def big(c: str) -> str:
        return f"cast({c} as decimal(16, 0))"

    score = F.expr(f"(cast(1000 as decimal(4, 0)) * {big('a')} * {big('n')}) div ({big('l')} * {big('r')})")
    missing = F.array_compact(F.array(F.when(F.col("l").isNull(), F.col("first")), F.when(F.col("r").isNull(), F.col("rest"))))
    cuts = cuts.groupBy("lang", "key", "a", "held", "n").agg(
        F.min(F.when(F.size(missing) == 0, F.struct(score.alias("score"), "cut", "l", "r"))).alias("best"), F.flatten(F.collect_set(missing)).alias("missing")
    )
    return cuts.select("lang", "key", "a", "held", "n", "best.l", "best.r", "best.score", "missing")


def floors(scored: DataFrame, top: int) -> DataFrame:
    """Lowest score among the ``top`` best phrases of each language that has so many (``floor``)."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    final = scored.where("not held and size(missing) = 0").select("lang", "score", place.alias("place")).where(F.col("place") <= top)
    return final.where(F.col("place") == top).select("lang", F.col("score").alias("floor"))


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` best phrases of two to five words in each language.

    Words are what blanks and tabs separate, A-Z in lower case; phrases end at
    ``. , ; : ! ?`` and at line breaks. A phrase found ``a`` times (``min_count`` or more) whose first part is found
    ``l`` times and whose rest ``r`` times scores ``floor(1000 a n / (l r))`` at
    its lowest-scoring cut, the first of them at a tie; ``n`` is the number of words in the language. A phrase that
    only occurs within one longer phrase is left out.

    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``, ranked by score, then count, then phrase. Null and
    empty texts have no words; repeated rows count each; an empty table gives an
    empty result; other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = saved(count_words(docs), "words")
    totals = saved(counted.groupBy("lang").agg(F.sum("a").alias("n")), "word-totals")
    words = saved(counted.where(F.col("a") >= min_count), "frequent-words").join(totals, "lang")
    words = words.withColumn("bound", F.expr("1000 * n div a"))
    frequent = filter_of(words)

    phrases = saved(words.where("false").select("lang", "key", "a", "held"), "phrases")
    fresh, scored = phrases, saved(score_phrases(phrases, words, totals), "scored")
    step = 0
    while True:
        floor = floors(scored, top)
        rarer = [0, *[1000 * share for share in OPENED]][step : step + 2] if step < len(OPENED) else None
        opened = fresh.where(F.expr(f"length(key) < {8 * MAX_WORDS}")).withColumn("first", F.expr("substring(key, 1, 8)"))
        opened = opened.join(words.select("lang", F.col("key").alias("first"), "bound"), ["lang", "first"]).select("lang", "key", "bound")
        if rarer is not None:
            above, least = rarer
            now = (F.col("bound") >= least) & (F.lit(True) if not above else F.col("bound") < above)
            opened = opened.union(words.where(now).select("lang", "key", "bound"))
        opened = saved(opened.join(floor, "lang", "left").where("floor is null or bound >= floor"), "opened")
        wanted = scored.select("lang", F.explode("missing").alias("key")).union(phrases.where("held is null").select("lang", "key"))
        wanted = saved(wanted.distinct(), "wanted")
        if step >= len(OPENED) and opened.isEmpty() and wanted.isEmpty():
            break
        found = count_phrases(docs, filter_of(opened), frequent, filter_of(wanted), rare=step == 0).where(F.col("a") >= min_count)
        found = found.join(wanted.withColumn("asked", F.lit(True)), ["lang", "key"], "left")
        answered = F.col("asked") | (F.length("key") == 8 * MAX_WORDS)
        found = saved(found.withColumn("held", F.when(answered, F.col("held"))).drop("asked"), "found-phrases")
        fresh = saved(found.join(phrases, ["lang", "key"], "left_anti"), "new-phrases")
        known = phrases.where("held is not null")
        phrases = saved(known.union(found.join(known, ["lang", "key"], "left_anti")), "phrases")
        scored = saved(score_phrases(phrases, words, totals), "scored")
        step += 1

    last = scored.where("not held").join(floors(scored, top), "lang", "left").where("floor is null or score >= floor").drop("floor", "missing", "held")
    last = saved(last, "contenders")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled(docs, last).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
