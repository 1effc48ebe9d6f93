"""Secrets in text: fixed forms, and random strings found by character models.

Fixed forms are assignments to names like ``password``, access keys and long
hexadecimal strings. Beyond these, a long string of letters, digits and signs
is a secret if it looks drawn at random rather than written: two first-order
Markov models, one of random strings and one of ordinary identifiers, give the
log-likelihood ratio of its character pairs. All of it runs as Spark SQL
functions.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SpanKind:
    """Matches of ``pattern``, kept if they (or ``group``) have ``least`` characters or more."""

    name: str
    pattern: str
    least: int
    group: int = 0


VALUE = r"[A-Za-z0-9+/_.=-]+"
BASE_KINDS = (
    SpanKind("assign", rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})""", 6, 2),
    SpanKind("access", r"AKIA[A-Z0-9]{16,}", 20),
    SpanKind("hex", r"[0-9a-f]{24,}", 24),
)
#: What the models judge: long strings with a letter, also without digits.
CANDIDATE = SpanKind(
    "random", r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}", 16
)
#: Texts that give labelled strings to fit the models on, at most.
TRAINING_DOCUMENTS = 10_000
#: Weight of a character's own frequency against that of its pairs, in pairs.
PRIOR = 5.0
#: Mean log-likelihood ratio per character pair from which a string is a secret.
MIN_RATIO = 0.5

def matches_of(text: Column, kind: SpanKind, rank: int) -> Column:
    """Leftmost matches that do not overlap: their number ``at``, the length of the text since the last one, and what they hold."""
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit")
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length).alias("gap")
    held = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)).alias("held") if kind.group else F.array(F.lit("")).alias("held")

    def match(m: Column, at: Column) -> Column:
        size = F.length(m["held"] if kind.group else m["hit"])
        return F.struct(F.lit(rank).alias("rank"), at.alias("at"), m["gap"].alias("gap"), m["hit"].alias("hit"), (size >= kind.least).alias("kept"))

    return F.when(text.rlike(kind.pattern), F.transform(F.arrays_zip(gaps, hits, held), match)).otherwise(F.array().cast(_MATCHES))


_MATCHES = "array<struct<rank:int,at:int,gap:int,hit:string,kept:boolean>>"


def character_pairs(value: Column) -> Column:
    """Number of each neighbouring pair of characters: 128 times the first plus the second."""
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(127)))
    return F.zip_with(F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: a * 128 + b)


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from strings (``value``) labelled ``secret``.

    Both models share the alphabet of letters, digits and signs. A pair that was
    seldom seen counts by how common its second character is. Without samples all ratios are 0. The result has
    128 * 128 numbers, whatever the number of samples.
    """
    pairs = samples.select("secret", F.explode(character_pairs(F.col("value"))).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["count"] for r in pairs.groupBy("secret", "pair").count().collect()}
    if len({secret for secret, _ in counts}) < 2:
        return [0.0] * (128 * 128)
    firsts: dict[tuple[bool, int], float] = defaultdict(float)
    seconds: dict[tuple[bool, int], float] = defaultdict(float)
    totals: dict[bool, float] = defaultdict(float)
    for (secret, pair), n in counts.items():
        firsts[secret, pair // 128] += n
        seconds[secret, pair % 128] += n
        totals[secret] += n

    def log_share(secret: bool, pair: int) -> float:
        alone = (seconds[secret, pair % 128] + 0.5) / (totals[secret] + 0.5 * 66)
        return math.log((counts.get((secret, pair), 0) + PRIOR * alone) / (firsts[secret, pair // 128] + PRIOR))

    return [round(log_share(True, p) - log_share(False, p), 4) for p in range(128 * 128)]


def labelled_strings(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Random and ordinary strings (``value``, ``secret``) from at most about ``max_documents`` texts.

    Random are the values of fixed-form secrets and, for each text, its digest
    in two notations, one also without its digits and signs. Ordinary are the text's phrases written as names are:
    with hyphens, underscores, slashes or capitals, some with a number behind;
    its long words; and a point in time.
    """
    share = min(1.0, max_documents / max(1, docs.count()))
    number = F.xxhash64("doc_id", "text")
    chosen = docs.where("text is not null").where(F.pmod(number, F.lit(1 << 30)) < int(share * (1 << 30)))
    fixed = [F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group)) for kind in BASE_KINDS]
    digest = F.sha2("text", 256)
    mixed = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    drawn = F.array(digest, mixed, F.regexp_replace(mixed, "[^A-Za-z]", ""))

    def name(phrase: Column, i: Column) -> Column:
        sign = F.element_at(F.array(*map(F.lit, ("-", "_", "/", ""))), (i % 4 + 1).cast("int"))
        cased = F.when(sign == "", F.initcap(phrase)).when(i % 5 == 0, F.upper(phrase)).otherwise(phrase)
        written = F.replace(cased, F.lit(" "), sign)
        return F.when(i % 3 == 0, F.concat(written, sign, F.pmod(F.hash(phrase), F.lit(3000)))).otherwise(written)

    phrases = F.regexp_extract_all("text", F.lit(r"[A-Za-z]{2,}(?: [A-Za-z0-9]+){1,4}"), F.lit(0))
    long_words = F.regexp_extract_all("text", F.lit(r"[A-Za-z]{12,}"), F.lit(0))
    time = F.date_format(F.timestamp_seconds(F.pmod(number, F.lit(1 << 31))), "yyyy-MM-dd'T'HH-mm-ss")
    secret = F.transform(F.concat(*fixed, drawn), lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret")))
    plain = F.transform(F.concat(F.transform(phrases, name), long_words, F.array(time)), lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret")))
    return chosen.select(F.inline(F.concat(secret, plain))).where("length(value) >= 12")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Spans of secrets in every whole ``text``.

    Returns ``doc_id``, ``base`` (spans of the fixed forms) and ``spans`` (these
    and random strings that overlap none of them), each an array sorted by
    start, with ``start`` and ``stop`` (exclusive) in code points and ``kind``.
    ``samples`` (``value``, ``secret``) trains the models; by default labelled
    strings from ``docs``. A null text counts as empty and has no spans; repeated rows are
    searched each; an empty table gives an empty result.
    """
    ratios = F.from_json(F.lit(json.dumps(fit_ratios(labelled_strings(docs) if samples is None else samples))), "array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = (*BASE_KINDS, CANDIDATE)
    candidate = len(BASE_KINDS)
    itself = F.array(F.struct(F.lit(-1), F.lit(0), F.lit(0), F.lit(""), F.lit(True))).cast(_MATCHES)  # also a text without matches keeps a row
    matches = F.concat(itself, *[matches_of(F.col("text"), kind, rank) for rank, kind in enumerate(kinds)])
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = read.select("row", "doc_id", F.inline(matches)).where("hit is not null")

    pairs = character_pairs(F.col("hit"))
    ratio = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + F.element_at(ratios, p + 1))
    found = found.withColumns({
        "kept": F.col("kept") & ((F.col("rank") < candidate) | (ratio >= min_ratio * F.size(pairs))),
        "size": F.length("hit"),
    }).drop("hit").repartition("row")

    # Running sums give the places, one step for each match.
    so_far = Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    found = found.where("kept").withColumn("start", F.col("stop") - F.col("size"))
    fixed = F.col("rank").between(0, candidate - 1)
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    behind = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumns({
        "reached": F.max(F.when(fixed, F.col("stop"))).over(before), "next": F.min(F.when(fixed, F.col("start"))).over(behind)
    })
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("stop")))
    names = F.array(*[F.lit(kind.name) for kind in kinds])
    span = F.struct("start", "rank", "stop", F.get(names, F.col("rank")).alias("kind"))
    return found.groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.when(fixed, span))).alias("base"),
        F.array_sort(F.collect_list(F.when(fixed | ((F.col("rank") == candidate) & apart), span))).alias("spans"),
    ).drop("row")
