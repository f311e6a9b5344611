"""Text quality rules recorded as a failure bitmask, using only built-in DataFrame functions.

Metrics are computed once per text and each rule maps to one bit. The stored metrics table can then
be used to evaluate any policy, and the impact of each of its rules, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.columns import (
    WORD,
    bind,
    indexes,
    evaluate_once,
    or_empty,
    unique_column_name,
)
from pixelframe.partitioning import repartition_small_input
from pixelframe.sources.workspace import run_folder, store

WINDOW_WORDS = 8
SYMBOL = r"[#*$%&|<>]"

# Failure predicates over the text metrics. A rule's position determines its bit in stored metrics
# tables, so new rules must be appended.
RULES = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "stuttering": lambda m: 100 * m.n_stutters > 30 * m.n_words,
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects texts that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        n_minor = F.bit_count(failure_bits.bitwiseAND(rule_mask(self.minor)))
        return (failure_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "few_letters",
        "mostly_capitals",
        "stuttering",
    ),
    minor=("repeated_lines", "odd_word_length"),
)


def build_quality_metrics(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Write and return one row per document with ``doc_id``, its metrics and ``failure_bits``.

    Null text is treated as empty: all metrics are zero and it fails ``too_few_words``. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input yields an empty
    table. Texts are measured in the task that reads them, without truncation.
    """
    record = bind(
        text_metrics("text"),
        lambda m: m.withField("failure_bits", _failure_bits_from_metrics(m)),
    )
    metrics_df = repartition_small_input(documents.select("doc_id", "text")).select(
        "doc_id", F.inline(F.array(record))
    )
    return store(
        metrics_df, run_folder(documents.sparkSession, "quality-ledger", output)
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` columns, overwriting those from any earlier policy."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def filter_by_quality(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules run inline to avoid a join."""
    bits_col = unique_column_name(documents, "failure_bits")
    flagged_df = documents.withColumn(bits_col, evaluate_once(failure_bits("text")))
    return flagged_df.filter(policy.keeps(F.col(bits_col))).drop(bits_col)


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute each rule's impact under a policy from the counts of distinct failure bitmasks.

    Returns one row per ``rule``. ``n_failed`` counts the documents that fail it. ``n_regained`` and
    ``words_regained`` count the documents and words recovered by dropping it. ``always`` and
    ``ever`` are the bitwise AND and OR of the failing documents' bitmasks, or null if the rule
    never fails. Empty input yields no rows.
    """
    mask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
    rules = [
        F.struct(F.lit(r).alias("rule"), F.lit(rule_mask([r])).alias("bit"))
        for r in RULES
    ]
    bits, bit = F.col("failure_bits"), F.col("bit")
    failed = bits.bitwiseAND(bit) != 0
    regained = ~policy.keeps(bits) & policy.keeps(bits.bitwiseAND(F.bitwise_not(bit)))
    by_rule = mask_counts.select("*", F.inline(F.array(*rules))).groupBy("rule")
    return by_rule.agg(
        F.sum(failed.cast("long") * F.col("n_documents")).alias("n_failed"),
        F.sum(regained.cast("long") * F.col("n_documents")).alias("n_regained"),
        F.sum(regained.cast("long") * F.col("n_words")).alias("words_regained"),
        F.bit_and(F.when(failed, bits)).alias("always"),
        F.bit_or(F.when(failed, bits)).alias("ever"),
    )


def failure_bits(text: Column | str) -> Column:
    """Return the bitmask of the rules that a text fails."""
    return bind(text_metrics(text), _failure_bits_from_metrics)


def text_metrics(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``word_chars``, ``n_symbols``, ``n_letters`` and ``n_capitals`` count code points in words.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts words in 8-word windows that occur more than once, and
    ``n_stutters`` counts words equal to the previous word.
    """
    text = or_empty(text)
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )

    def compute_metrics(words: Column, lines: Column, joined: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(joined),
            "n_symbols": F.regexp_count(joined, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(joined)
            - F.regexp_count(joined, F.lit(r"[^a-z\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(joined, F.lit(r"\p{Lu}")),
            "n_stutters": F.size(consecutive_repeats),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind(
        parts,
        lambda p: bind(
            F.concat_ws("", p.words), lambda j: compute_metrics(p.words, p.lines, j)
        ),
    )


def _failure_bits_from_metrics(measured: Column) -> Column:
    return sum(
        fails(measured).cast("long") * rule_mask([name])
        for name, fails in RULES.items()
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Only windows with matching hashes are compared as text."""

    def slice_window(items: Column, start: Column) -> Column:
        return F.slice(items, start + 1, WINDOW_WORDS)

    def hash_windows(word_hashes: Column) -> Column:
        starts = indexes(F.size(words) - WINDOW_WORDS + 1)
        return F.transform(
            starts, lambda start: F.hash(slice_window(word_hashes, start))
        )

    def find_repeat_starts(hashes: Column) -> Column:
        # Pack the hash (high 32 bits) and start index (low 32 bits) into a long for fast sorting.
        packed = F.transform(
            hashes, lambda value, i: F.shiftleft(value.cast("long"), 32) + i
        )
        candidates = _items_with_duplicate_keys(
            packed, lambda value: F.shiftright(value, 32)
        )
        starts = F.transform(
            candidates, lambda value: value.bitwiseAND(2**32 - 1).cast("int")
        )
        return F.sort_array(
            _items_with_duplicate_keys(
                F.transform(starts, to_text_window), lambda w: w.text
            ).start
        )

    def to_text_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", slice_window(words, start)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    def count_repeats(hashes: Column) -> Column:
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            bind(find_repeat_starts(hashes), count_covered_words)
        )

    return bind(
        bind(F.transform(words, lambda word: F.hash(word)), hash_windows), count_repeats
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def find_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(F.sort_array(items), find_duplicates)
