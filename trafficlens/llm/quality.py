"""Document quality metrics and a bitmask of failed rules, using only built-in Spark functions.

Texts are scanned once, by :func:`compute_quality_metrics`. A policy is a versioned set of rules, applied
as a mask over the failure bits. Evaluating another policy or running rule ablations reads only the metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bitwise_not,
    btrim,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trafficlens.llm.blocks import get_passthrough_columns, named, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\x20\x09-\x0D\p{L}\p{M}]"
NGRAM_SIZE = 5

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_non_letters",
    "n_capitals",
    "n_stutters",
)

# Failure condition for each rule. Its position determines its bit in persisted metrics, so append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 3 AND 100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 40 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "n_non_letters > 100 AND 100 * n_non_letters > 50 * word_chars",
    "shouting": "100 * n_capitals > 40 * (word_chars - n_non_letters)",
    "poor_vocabulary": "n_distinct_words * n_distinct_words < 2 * n_words",
    "short_text": "n_words < 50",
    "short_lines": "n_words < 5 * n_lines",
    "stuttering": "100 * n_stutters > 30 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is kept if it passes all ``rules``."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    def violations(self) -> Column:
        """Return the ``failed_rules`` bitmask restricted to this policy's rules."""
        return col("failed_rules").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a boolean column that is true for rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
_REPETITION_RULES = ("duplicate_lines", "poor_vocabulary", "stuttering")
_CHARACTER_RULES = ("many_symbols", "odd_word_length", "few_letters", "shouting")
STANDARD_POLICY = QualityPolicy(
    2, (*BASE_POLICY.rules, *_REPETITION_RULES, *_CHARACTER_RULES)
)
LONG_FORM_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "short_text", "short_lines")
)


def compute_quality_metrics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """Return the ``keep`` columns, ``METRIC_COLUMNS`` and the ``failed_rules`` bitmask for each row.

    Computed columns replace passthrough columns of the same name. Words are split on ASCII whitespace
    and lines on line feeds; blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier
    line, ``n_repeat_words`` counts words in a 5-gram that occurs more than once in the text, and
    ``n_stutters`` counts words equal to the previous word. Characters are code points. Null text is
    treated as empty: all metrics are 0 and it fails ``too_few_words``. Rows are evaluated independently,
    regardless of id, without a shuffle.
    """
    keep = get_passthrough_columns(keep, [*METRIC_COLUMNS, "failed_rules"])
    text = text_or_empty(text_column)
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    # Use the inline generator so that downstream filters and projections do not recompute the metrics.
    metrics = docs.select(
        *map(named, keep), inline(transform(array(words), _build_metrics_fn(text)))
    )
    failure_bits = (
        when(expr(RULES[name]), bit).otherwise(0).cast("long")
        for name, bit in RULE_BITS.items()
    )
    return metrics.withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to ``metrics``."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, with their columns unchanged."""
    nested_docs = docs.select(
        struct("*").alias("doc"), named(text_column).alias("text")
    )
    return (
        compute_quality_metrics(nested_docs, ["doc"])
        .filter(policy.keeps())
        .select("doc.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from a policy, or adding it. Empty input returns no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no other
    rule in the policy, so removing the rule would keep them and adding it would drop them;
    ``words_decided`` is their total word count. ``always_with`` is the bitmask of the rules that fail
    whenever this one does.
    """
    mask_counts = metrics.groupBy("failed_rules").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    fails_rule = col("failed_rules").bitwiseAND(col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.violations().bitwiseAND(bitwise_not("bit")) == 0
    )
    per_rule = mask_counts.select("*", inline(rules)).groupBy("rule", "bit")
    return per_rule.agg(
        col("rule").isin(*policy.rules).alias("in_policy"),
        F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("n_failed"),
        F.sum(when(is_only_failure, col("docs")).otherwise(0)).alias("n_decided"),
        F.sum(when(is_only_failure, col("words")).otherwise(0)).alias("words_decided"),
        bit_and(when(fails_rule, col("failed_rules"))).alias("always_with"),
    ).orderBy("bit")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if nested lambdas reference it."""
    return transform(array(value), body)[0]


def _build_metrics_fn(text: Column) -> Callable[[Column], Column]:
    """Return a function that maps the word array of ``text`` to a struct of its metrics."""

    def build_metrics_struct(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > NGRAM_SIZE, _count_repeated_ngram_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_non_letters": regexp_count(text, lit(NON_LETTER_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(metrics[name].cast("long").alias(name) for name in METRIC_COLUMNS)
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\x0b\x0c\r")) != ""
    )
    return lambda words: _let(
        non_blank_lines, lambda lines: build_metrics_struct(words, lines)
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort for texts that have none."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                get(sorted_ngrams, i - 1)["phrase"], get(sorted_ngrams, i + 1)["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(NGRAM_SIZE))
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("phrase"), i.alias("place"))
        )
        has_repeat = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_repeat,
            _let(_let(sort_array(entries), find_repeat_starts), count_covered),
        ).otherwise(0)

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(words[start + offset] for offset in range(NGRAM_SIZE)))

    return _let(
        transform(sequence(lit(0), size(words) - NGRAM_SIZE), build_ngram),
        count_repeated_words,
    )
