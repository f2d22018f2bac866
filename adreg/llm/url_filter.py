"""URL filters: all glob rules run at once over each URL as one bit-parallel automaton.

Every literal character of every rule is one bit of a multiword state. Reading a
character shifts the state, keeps the bits that expect this character, and lets
bits before a wildcard stay (Shift-And). URLs advance side by side, one position at
a time, so the work is (characters of the URLs) x (64-bit words of the rules).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.text import Block

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ANY = np.ones(256, dtype=bool)
_IN_HOST = _ANY.copy()
_IN_HOST[ord("/")] = False


@dataclass(frozen=True)
class UrlRule:
    """`site` is a host and the start of a path, such as `example.net/en/`; it covers subdomains."""

    site: str
    verdict: str

    @property
    def glob(self) -> str:
        """Glob over canonical URLs: `*` stays within the host or one path segment, `**` matches anything."""
        return f"*.{self.site}**"


class Automaton:
    """Shift-And masks of anchored globs with `*` (no slash) and `**` (anything)."""

    def __init__(self, globs: list[str]):
        steps: list[tuple[int, np.ndarray | None]] = []  # of each bit: its character (-1: a rule's start), its loop
        self.accepting = []
        for glob in globs:
            steps.append((-1, None))
            literals = glob.encode()
            at = 0
            while at < len(literals):
                if literals[at] == ord("*"):
                    wide = literals[at : at + 2] == b"**"
                    before = steps[-1]
                    loop = _ANY if wide or before[1] is _ANY else _IN_HOST
                    steps[-1] = (before[0], loop)
                    at += 2 if wide else 1
                else:
                    steps.append((literals[at], None))
                    at += 1
            self.accepting.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.initial = np.zeros(self.words, dtype=np.uint64)
        self.enter = np.zeros((256, self.words), dtype=np.uint64)
        self.stay = np.zeros((256, self.words), dtype=np.uint64)
        for i, (char, loop) in enumerate(steps):
            word, bit = i // 64, np.uint64(1) << np.uint64(i % 64)
            if char < 0:
                self.initial[word] |= bit
            else:
                self.enter[char, word] |= bit
            if loop is not None:
                self.stay[loop, word] |= bit

    def matches(self, block: Block) -> Iterator[np.ndarray]:
        """For each glob in turn, which of the block's texts it matches."""
        sizes = np.diff(block.offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, longest_first = block.offsets[:-1][order], -sizes[order]
        state = np.tile(self.initial, (block.n, 1))
        for at in range(int(sizes.max(initial=0))):
            going = int(np.searchsorted(longest_first, -at))  # texts longer than `at`
            chars = block.data[starts[:going] + at]
            now = state[:going]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:going] = (moved & self.enter[chars]) | (now & self.stay[chars])
        by_text = np.empty_like(state)
        by_text[order] = state
        for i in self.accepting:
            yield (by_text[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1) == 1


def _longest_rule(rules: list[UrlRule]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    ranked = sorted(range(len(rules)), key=lambda i: (len(rules[i].site), -i))

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton([rules[i].glob for i in ranked])
        for urls in batches:
            winner = np.full(len(urls), -1)
            for i, hit in zip(ranked, automaton.matches(Block(urls)), strict=True):
                winner[hit] = i
            yield pa.array(winner.astype(np.int32))

    return judge


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without `://`."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _UPPER.lower()), F.regexp_extract(url, pattern, 2)


def filter_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, the longest fitting `rule` (null: none) and its `verdict`.

    Of equally long rules the first listed wins; URLs that no rule fits get `default`.
    Each row is judged alone. Columns of the same names are replaced.
    """
    host, path = host_and_path(url)
    pages = pages.withColumns({"host": host, "path": path})
    if not rules:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    winner = F.arrow_udf(_longest_rule(rules), "int")(F.concat(F.lit("."), "host", "path"))
    listed = F.array(*(F.struct(F.lit(r.site).alias("rule"), F.lit(r.verdict).alias("verdict")) for r in rules))
    pages = pages.withColumn("_rule", F.when(winner >= 0, F.get(listed, winner)))
    return pages.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", F.lit(default))}).drop("_rule")


SITE_RULES = [UrlRule("net/", "block"), UrlRule("example.net/en/", "allow"),
              UrlRule("example.com/de/", "block"), UrlRule("org/fr/", "allow")]


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of `root` with the verdict of the site rules on its URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
