"""Quality rules kept as a ledger: one bit per failed rule, beside the measurements behind it.

Texts are read once. Which rules decide is left to a policy, a named set of rules, so that changing a
policy or asking what one rule alone rejects needs the ledger only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from featurefold.llm.columns import unused_name
from featurefold.llm.words import covered, window_hashes, word_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")
REPEAT_WINDOW = 5
SPACES = b" \t\n\v\f\r"


def _mostly_latin(m: Column) -> Column:
    """Whether plain Latin letters make up most of the text. Other scripts may have no spaces or no capitals."""
    return 2 * m["n_letters"] > m["word_chars"]


#: Rule name: condition on the measurements under which a document fails it. A rule's bit is its place
#: in this table, so new rules go at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: (10 * m["n_symbols"] > m["n_words"]) & (m["n_symbols"] > 2),
    "repeated_lines": lambda m: (10 * m["n_dup_lines"] > 3 * m["n_lines"]) & (m["n_dup_lines"] > 2),
    "word_length": lambda m: (m["word_chars"] > 15 * m["n_words"]) & _mostly_latin(m),
    "shouting": lambda m: (2 * m["n_capitals"] > m["n_letters"]) & (m["n_words"] >= 10) & _mostly_latin(m),
}
BASE_RULES = ("few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE_RULES, "v1": tuple(RULES)}


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text. Null and empty texts measure 0 throughout."""
    text = text or b""
    words = text.split()
    n = len(words)
    raw = np.frombuffer(text, np.uint8)
    continuation = int(((raw & 0xC0) == 0x80).sum())
    chars = len(text) - continuation - sum(text.count(bytes([c])) for c in SPACES)
    symbols = sum(text.count(bytes([c])) for c in b"#*$%&|<>")
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = int(covered(np.flatnonzero(np.isin(windows, twice)), REPEAT_WINDOW, n).sum()) if len(twice) else 0
    capitals = int(((raw >= 65) & (raw <= 90)).sum())
    letters = capitals + int(((raw >= 97) & (raw <= 122)).sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated, len(lines), letters, capitals


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)


def rule_bits(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def _failed(measured: Column) -> Column:
    bits = [F.when(rule(measured), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the measurements and ``failed``, a long with one bit per rule that the text fails.

    A null text counts as one without words. Every input row gives a row, repeated ones too.
    """
    measured = docs.select(id_col, _measures(F.col(text_col).cast("binary")).alias("m"))
    return measured.select(id_col, "m.*", _failed(F.col("m")).alias("failed"))


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: ``rule, n_failed, n_only``, the latter what it alone rejects.

    The ledger is first counted by failure pattern, so at most ``2 ** rules`` rows go on.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    each = patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.rule", "r.bit")
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).cast("long")
    return each.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(F.col("bits") == F.col("bit")).alias("n_only"),
    )


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows whose text passes the policy, with all their columns. Each row is judged by itself."""
    measured = unused_name(docs)
    ledger = docs.withColumn(measured, _measures(F.col(text_col).cast("binary")))
    return ledger.where(passes(policy, _failed(F.col(measured)))).drop(measured)
