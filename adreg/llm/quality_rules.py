"""Quality rules as a ledger of failure bits.

`rule_ledger` evaluates every rule once and stores its measurements and one bit for
each failed rule. Policies are masks over these bits: applying another policy, or
asking what each rule removes, reads the ledger and not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adreg.llm.text import Block, blocks, mix, span_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For each key, the number of equal keys before it in sorted order is above zero, or it has a follower."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def _measure(block: Block) -> list[np.ndarray]:
    salt = mix(np.arange(block.n, dtype=np.uint64))
    in_word = np.zeros(len(block.data) + 1, dtype=np.int64)
    in_word[block.starts] += 1
    in_word[block.ends] -= 1
    chars = block.per_text(np.cumsum(in_word[:-1]) * ((block.data & 0xC0) != 0x80))

    at, grams = block.windows(3)
    again = np.zeros(len(block.starts) + 2, dtype=bool)
    again[at] = _repeated(grams ^ salt[block.word_text[at]])
    covered = again[:-2].copy()
    covered[1:] |= again[:-3]
    covered[2:] |= again[:-4]
    repeat_words = np.bincount(block.word_text[covered], minlength=block.n)

    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.concatenate([starts[1:], [len(block.data)]])
    ends = ends - ((ends > starts) & (block.data[ends - 1] == 0x0A)) if len(ends) else ends
    words_before = np.searchsorted(block.starts, starts), np.searchsorted(block.starts, ends)
    filled = words_before[1] > words_before[0]
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    lines = np.bincount(text, minlength=block.n)
    keys, first = np.unique(span_hashes(block.byte_sums, starts, ends) ^ salt[text], return_index=True)
    distinct = np.bincount(text[first], minlength=block.n)
    return [block.n_words, chars, block.per_text(_SYMBOL[block.data]), lines - distinct, repeat_words, lines]


def _measure_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = [_measure(block) for block in blocks(texts)]
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(MEASURES)
        yield pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=list(MEASURES))


def measurements(text: str | Column) -> Column:
    """Struct of the measurements of a text; a null text measures as an empty one."""
    return F.arrow_udf(_measure_all, ", ".join(f"{m} long" for m in MEASURES))(text)


@dataclass(frozen=True)
class Rule:
    """A text fails the rule when `fails` (SQL over the measurements) is true."""

    name: str
    fails: str


#: In the order of their bits. A ledger stays readable as long as rules are only appended.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("long_words", "word_chars > 30 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version and the rules that reject under it."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        names = [r.name for r in rules]
        return sum(1 << names.index(x) for x in self.rules)


BASE_POLICY = Policy("base", ("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy("prose-1", tuple(r.name for r in RULES))


def rule_ledger(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`documents` without its text, with the measurements and `failures`, a bit mask of failed rules.

    Columns of the same names are replaced. Each row is judged alone, so repeated
    rows get equal results. Null and empty texts have no words.
    """
    ledger = documents.withColumn("_m", measurements(text))
    ledger = ledger.withColumns({m: F.col(f"_m.{m}") for m in MEASURES}).drop("_m", text)
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    return ledger.withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where a ledger row passes `policy`."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules))) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of `policy`: the texts that fail it, and those kept if it alone were dropped.

    Rows are first counted by their failure bits, of which there are few.
    """
    mask = policy.mask(rules)
    by_bits = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    bits = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
            for i, r in enumerate(rules) if r.name in policy.rules]
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (by_bits.withColumn("r", F.explode(F.array(*bits))).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("failed_only_this")))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document of `root` with its measurements, whether it fails the base policy, and the prose verdict."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return rule_ledger(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(PROSE_POLICY).alias("kept"), "failures")
