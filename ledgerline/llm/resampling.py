"""Quality classification by importance resampling.

Two bags of hashed word n-grams describe text: one the target (documents
labelled good), one everything there is. The log-likelihood ratio of a
document under the two is its importance weight. A level that separates the
labelled documents best says how many documents are worth keeping; that many
are then drawn without replacement, each with a chance in proportion to its
weight (Gumbel top-k: the ``k`` largest of log weight plus Gumbel noise).

Toxic text reads like good text but for a few words, which hardly change that
ratio. It has a second one, of toxic against clean labelled text, in which a
document counts by its most telling n-gram. Documents beyond the level that
separates toxic from clean ones best are not drawn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.packed import SIGNS_APART, chained, text_slices, words
from ledgerline.llm.tables import map_batches, saved

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 15
#: Buckets for toxic n-grams, a multiple of the above: so many that a telling word seldom shares its own.
TOXIC_BUCKETS = 1 << 22
#: Standard errors by which an n-gram must be more frequent in toxic text to count.
TOXIC_ERRORS = 2.0
#: Labelled documents that the target and the level are fitted on, at most.
TRAINING_DOCUMENTS = 40_000
#: Occurrences added to a bucket on both sides, so that rare n-grams say little.
PRIOR = 20.0
#: Rows among which the k-th largest value is looked up directly.
DIRECT_ROWS = 10_000



def text_grams(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the single words and word pairs of some texts, and each gram's text.

    Signs count as words of their own.
    """
    for part in text_slices(texts):
        singles, bounds = words(part, SIGNS_APART)
        of = part.first + np.repeat(np.arange(len(part)), np.diff(bounds))
        together = of[1:] == of[:-1]
        grams = np.concatenate([singles, chained(singles, 2)[together]]) % np.uint64(buckets)
        yield grams.astype(np.int64), np.concatenate([of, of[1:][together]])


def gram_counts(texts: DataFrame, buckets: int = BUCKETS, by_text: bool = False) -> np.ndarray:
    """How often each bucket occurs in all texts: one array per task, summed by Spark.

    ``by_text`` counts the texts that a bucket occurs in instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for grams, of in text_grams(batch.column(0), buckets):
                if by_text:
                    grams = np.unique(of * buckets + grams) % buckets
                sums += np.bincount(grams, minlength=buckets)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"bucket": at, "n": sums[at]})

    counted = map_batches(texts.select("text"), run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    out = np.zeros(buckets)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def toxic_evidence(toxic: np.ndarray, n_toxic: int, clean: np.ndarray, n_clean: int) -> np.ndarray:
    """How much more often each bucket surely occurs in toxic than in clean texts.

    Takes the number of texts with each bucket and of all texts. Returns the
    lower bound of the log ratio of the shares; 0 where it is negative.
    """
    share = max(1, n_clean) / max(1, n_toxic)
    toxic, clean = toxic + 1, clean + share
    return np.maximum(np.log(toxic / clean * share) - TOXIC_ERRORS * np.sqrt(1 / toxic + 1 / clean), 0)


def log_weights(docs: DataFrame, ratios: np.ndarray, evidence: np.ndarray) -> DataFrame:
    """Log importance weight and strongest toxic evidence of every whole text.

    Returns ``doc_id``, ``n_grams``, ``log_weight`` and ``toxicity``.
    """
    telling = np.flatnonzero(evidence)
    shared = docs.sparkSession.sparkContext.broadcast((ratios, len(evidence), telling, evidence[telling]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, size, telling, strength = shared.value
        toxic = np.zeros(size)
        toxic[telling] = strength
        for batch in batches:
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            sums, most = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for grams, of in text_grams(batch.column(1), size):
                counts += np.bincount(of, minlength=batch.num_rows)
                sums += np.bincount(of, ratio[grams % len(ratio)], batch.num_rows)
                np.maximum.at(most, of, toxic[grams])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "n_grams": counts, "log_weight": sums, "toxicity": most})

    return map_batches(
        docs.selectExpr("cast(doc_id as long) doc_id", "text"), run, "doc_id long, n_grams long, log_weight double, toxicity double"
    )


def best_level(values: np.ndarray, good: np.ndarray, even: bool = True) -> float:
    """The level that keeps good values (at or above it) and rejects bad ones best.

    The mean of the two groups' hit rates counts, or the number of all hits if
    not ``even``; within the gap that gives
    the best mean the middle is taken. Without any bad example everything passes.
    """
    if good.all() or not good.any():
        return -np.inf
    ranked = np.argsort(values, kind="stable")
    values, good = values[ranked], good[ranked]
    kept = 1 - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    rejected = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    hits = kept + rejected if even else kept * good.sum() + rejected * (~good).sum()
    hits[1:-1][values[1:] == values[:-1]] = -1  # equal values stay together
    at = int(np.argmax(hits))
    if at in (0, len(values)):
        return float(values[0] if at == 0 else np.nextafter(values[-1], np.inf))
    return float((values[at - 1] + values[at]) / 2)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the row's key only, so a retried task draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, value: str, key: str, k: int) -> tuple[float, int]:
    """The ``k``-th row's value and key, by value descending and key ascending.

    Counts rows in ranges of values and looks closer at the range that holds
    the k-th, until few enough rows are left to sort them.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    while n > DIRECT_ROWS and high > low:
        width = (high - low) / 1024
        bin_of = F.least(F.floor((F.col(value) - low) / width), F.lit(1023))
        found = rows.where(F.col(value).between(low, high)).groupBy(bin_of.alias("bin"))
        bins = found.agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(bins.collect(), reverse=True):
            if k <= row["n"]:
                low, high, n = row["low"], row["high"], row["n"]
                break
            k -= row["n"]
    inside = rows.where(F.col(value).between(low, high)).orderBy(F.desc(value), key).select(value, key)
    if n <= DIRECT_ROWS:
        return tuple(inside.limit(k).collect()[-1])
    # Equal values only: the k-th key decides, found in the same way.
    at, _ = kth_largest(inside.select((-F.col(key)).alias("turned"), key), "turned", key, k)
    return low, int(-at)


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0, among: Column | None = None) -> DataFrame:
    """Mark ``k`` rows drawn without replacement in proportion to ``exp(log_weight)``.

    Only rows for which ``among`` holds are drawn from (default: all). Adds ``selected``. Needs a unique ``doc_id``; equal draws go to smaller ids.
    """
    draw = F.col("log_weight") + gumbel_noise(F.col("doc_id"), seed)
    drawn = weighted.withColumn("draw", draw if among is None else F.when(among, draw))
    if k <= 0:
        return drawn.withColumn("selected", F.lit(False)).drop("draw")
    value, key = kth_largest(drawn, "draw", "doc_id", k)
    inside = (F.col("draw") > value) | ((F.col("draw") == value) & (F.col("doc_id") <= key))
    return drawn.withColumn("selected", F.coalesce(inside, F.lit(False))).drop("draw")


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS, seed: int = 0
) -> DataFrame:
    """Mark which documents to keep (``selected``) for their likeness to good, clean text.

    ``labels`` has ``doc_id``, ``quality`` (1: good) and ``toxic`` (1: not to be
    kept, whatever its quality; null: clean); rows with another null are not used. The
    target and toxic models and the levels are fitted on one half each of at most
    ``max_documents`` labelled documents, the raw model on all text. Returns ``doc_id``, ``n_grams``, ``log_weight`` and
    ``selected`` for every row. A null or empty text has weight 0 in the log:
    neither good nor bad. Without labels of both kinds every document is kept.
    """
    known = labels.where("doc_id is not null and quality is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    total = known.count()
    if total > max_documents:
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
        known = known.where(bucket < int(max_documents / total * (1 << 40)))
    # At most about ``max_documents`` short rows: sent to the texts, which then stay where they are.
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "quality-labelled")
    half = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2))
    target = gram_counts(labelled.where("quality = 1 and toxic = 0").where(half == 0))
    raw = gram_counts(docs)
    expected = raw / max(1.0, raw.sum()) * target.sum()
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    sides = [labelled.where(half == 0).where(F.col("toxic") == t) for t in (1, 0)]
    evidence = toxic_evidence(*[x for side in sides for x in (gram_counts(side, TOXIC_BUCKETS, by_text=True), side.count())])
    others = labelled.where(half == 1)  # the models have not seen these
    examples = log_weights(others, ratios, evidence).join(known, "doc_id").toArrow()
    weights, toxicity, good, harmless = (examples[c].to_numpy() for c in ("log_weight", "toxicity", "quality", "toxic"))
    good, harmless = good == 1, harmless == 0
    level = best_level(weights[harmless], good[harmless])  # toxic ones have a level of their own
    highest = -best_level(-toxicity, harmless, even=False)
    weighted = saved(log_weights(docs, ratios, evidence), "quality-weights")
    among = F.col("toxicity") <= F.lit(highest)
    wanted = weighted.where(among & (F.col("log_weight") >= F.lit(level))).count()
    return gumbel_top_k(weighted, wanted, seed, among).drop("toxicity")
