"""Allow and block rules for URLs, matched all at once.

Every rule becomes a glob pattern over the canonical address
``.host<separator>path``. The patterns lie side by side in one long bit mask
(Shift-And): one bit per pattern position, shifted by one for each character
read, so that all patterns advance together whatever their number. A ``*``
keeps its position for any character of the host or path it stands in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import map_batches

ALLOW, BLOCK = "allow", "block"
_BREAK = "\n"  # between host and path; a rule cannot contain it


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and paths that start with ``path``.

    Both parts may hold ``*`` for any run of characters.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class WildcardAutomaton:
    """Glob patterns packed into one Shift-And mask (Python integers span the machine words)."""

    def __init__(self, patterns: Iterable[str]):
        self.start = self.stay_host = self.stay_path = self.final = 0
        self.letters: dict[str, int] = {}
        self.owner: dict[int, int] = {}
        at = 0
        for k, pattern in enumerate(patterns):
            self.start |= 1 << at
            in_path = False
            for letter in pattern:
                if letter == "*":
                    if in_path:
                        self.stay_path |= 1 << at
                    else:
                        self.stay_host |= 1 << at
                else:
                    self.letters[letter] = self.letters.get(letter, 0) | 1 << at
                    at += 1
                    in_path |= letter == _BREAK
            self.final |= 1 << at
            self.owner[at] = k
            at += 1

    def matches(self, text: str) -> list[int]:
        """Patterns that match a prefix of ``text``, in their given order."""
        state, found, stay = self.start, self.start & self.final, self.stay_host
        for letter in text:
            if letter == _BREAK:
                state = (state & self.letters.get(letter, 0)) << 1
                stay = self.stay_path
            else:
                state = (state & self.letters.get(letter, 0)) << 1 | state & stay
            found |= state & self.final
        out = []
        while found:
            low = found & -found
            out.append(self.owner[low.bit_length() - 1])
            found ^= low
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], patterns: list[UrlRule] | None = None, default: str = ALLOW
) -> DataFrame:
    """Apply ``rules``, then ``patterns``, then ``default`` to every row's ``url``.

    The longest fitting rule decides (of equally long ones the first). Where
    none fits, the longest fitting pattern decides, else ``default``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null unless one of ``rules``
    fits), ``verdict`` and ``pattern`` (what decided instead, if anything).
    A null URL, or one without ``://``, has an empty host and path and gets the
    default unless a rule fits those.
    """
    every = [*rules, *(patterns or [])]
    if bad := [r for r in every if _BREAK in r.name or r.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"not a rule: {bad[0]}")
    ranked = sorted(every, key=lambda r: (r not in rules, -len(r.name)))
    names = [r.name for r in ranked]
    fixed = sum(r in rules for r in ranked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton(f"*.{r.host}{_BREAK}{r.path}" for r in ranked)
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            best = [min(automaton.matches(f".{h.replace(_BREAK, ' ')}{_BREAK}{p.replace(_BREAK, ' ')}"), default=None) for h, p in zip(hosts, paths)]
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array([names[b] if b is not None and b < fixed else None for b in best], pa.string()),
                pa.array([default if b is None else ranked[b].verdict for b in best], pa.string()),
                pa.array([names[b] if b is not None and b >= fixed else None for b in best], pa.string()),
            ], ["page_id", "host", "path", "rule", "verdict", "pattern"])

    host, path = url_parts(F.col("url"))
    return map_batches(
        pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path")),
        run,
        "page_id long, host string, path string, rule string, verdict string, pattern string",
    )
