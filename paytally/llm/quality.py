"""Quality rules backed by a metrics table: each text is measured once, and each rule it fails sets one bit.

A policy is a versioned bitmask over the rules. Changing the policy, or measuring each rule's impact, reads only the
metrics table and never rescans the texts. Everything is built from SQL functions, and only `run_rule_ablation` shuffles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.documents import (
    WORD_PATTERN,
    count_matches,
    doc_id,
    bind_once,
    text_or_empty,
    split_words,
)
from paytally.storage import materialize

# Each rule's failure condition. A rule's bit is its index here, so append new rules to keep stored metrics valid.
QUALITY_RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "broken_characters": "100 * n_broken > word_chars",
    "some_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_repeated_phrases": "100 * n_repeat_words > 20 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(QUALITY_RULES)}

PHRASE_LENGTH = 3
_SYMBOL_PATTERN = "[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
# Control characters other than whitespace, and the Unicode replacement character.
_CORRUPT_CHAR_PATTERN = r"[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]"
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(QUALITY_RULES)):
            raise ValueError(f"unknown quality rules: {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def passes(self) -> Column:
        """Return whether a metrics row passes all of the policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "mostly_duplicate_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
        "broken_characters",
    ),
)
STRICT_POLICY = QualityPolicy(
    3, (*STANDARD_POLICY.rules, "some_duplicate_lines", "some_repeated_phrases")
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute each document's metrics and write them, with `doc_id` and `failure_bits`, to `path` or scratch space.

    Returns one row per input row, including duplicate rows and null ids. A null or empty text has all-zero metrics
    and fails `too_few_words`. Texts are never truncated, and other columns are ignored.
    """
    metrics = _evaluate_rules(docs, doc_id())
    if path is None:
        return materialize(metrics)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag, the `policy_version` and the policy's `failed_rules` to a metrics table."""
    failed_rules = (
        F.when(F.col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return metrics.withColumns(
        {
            "kept": policy.passes(),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
        }
    )


def keep_passing(docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY) -> DataFrame:
    """Return the rows of `docs` that pass the policy, preserving all input columns regardless of their names."""
    return (
        _evaluate_rules(docs, F.struct("*").alias("document"))
        .filter(policy.passes())
        .select("document.*")
    )


def run_rule_ablation(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule under each policy. An empty metrics table returns no rows.

    `n_failing` counts the documents that fail the rule. `n_decisive` counts those that fail no other rule of the policy,
    and `decisive_words` is their word count: removing the rule from the policy keeps them, and adding it drops them.
    `always_failing_bits` and `ever_failing_bits` are the rules failed by all, and by any, of the failing documents.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules_sql = ", ".join(
        f"({policy.version}, '{rule}', {rule in policy.rules}, {bit}L, {policy.mask & ~bit}L)"
        for policy in policies
        for rule, bit in RULE_BITS.items()
    )
    policy_rules = F.inline(F.expr(f"array({policy_rules_sql})")).alias(
        "policy_version", "rule", "in_policy", "bit", "other_bits"
    )
    failure_bits = F.col("failure_bits")
    fails_rule = failure_bits.bitwiseAND(F.col("bit")) != 0
    is_decisive = fails_rule & (failure_bits.bitwiseAND(F.col("other_bits")) == 0)
    return (
        failure_counts.select("*", policy_rules)
        .groupBy("policy_version", "rule", "in_policy")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("n_failing"),
            F.sum(F.when(is_decisive, F.col("docs")).otherwise(0)).alias("n_decisive"),
            F.sum(F.when(is_decisive, F.col("words")).otherwise(0)).alias(
                "decisive_words"
            ),
            F.bit_and(F.when(fails_rule, failure_bits)).alias("always_failing_bits"),
            F.bit_or(F.when(fails_rule, failure_bits)).alias("ever_failing_bits"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return `passthrough_col`, the metrics and the failure bits for each row."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_struct = bind_once(
        split_words(text),
        lambda words: bind_once(
            lines,
            lambda nonblank_lines: _compute_text_metrics(text, words, nonblank_lines),
        ),
    )
    failures = (
        F.when(F.expr(QUALITY_RULES[name]), bit).otherwise(0).cast("long")
        for name, bit in RULE_BITS.items()
    )
    # A generator stops the optimizer from inlining the metric expressions into every downstream rule and filter.
    metrics = docs.select(passthrough_col, F.inline(F.array(metrics_struct)))
    return metrics.withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), failures)
    )


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def build_metrics_struct(word_chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(text, _SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(
                _find_repeated_phrase_starts(words), _count_covered_words
            ),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count_matches(text, _NON_LETTER_PATTERN),
            "n_capitals": count_matches(text, _UPPERCASE_PATTERN),
            "n_broken": count_matches(text, _CORRUPT_CHAR_PATTERN),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(F.length(F.concat_ws("", words)), build_metrics_struct)


def _find_repeated_phrase_starts(words: Column) -> Column:
    """Return the sorted start positions of the phrases that occur more than once.

    Sorting integers is far cheaper than sorting strings, so each phrase's hash is packed with its position and sorted
    first. Only phrases with a duplicate hash are then compared as strings, which keeps the result exact.
    """

    def get_phrase_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_LENGTH)]

    def encode_phrase(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_phrase_words(start)), _POSITION_BITS) + start

    def decode_phrase(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_phrase_words(start)).alias("phrase"),
            start.alias("start"),
        )

    codes = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_LENGTH), encode_phrase
    )
    candidates = _filter_repeated_values(
        codes, lambda code: F.shiftright(code, _POSITION_BITS)
    )
    repeated = _filter_repeated_values(
        F.transform(candidates, decode_phrase), lambda candidate: candidate["phrase"]
    )
    return F.when(
        F.size(words) > PHRASE_LENGTH, F.sort_array(repeated["start"])
    ).otherwise(F.array())


def _filter_repeated_values(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key_fn(value).isin(
                key_fn(F.get(sorted_values, index - 1)),
                key_fn(F.get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(F.sort_array(values), filter_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the phrases at the sorted `starts`, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(PHRASE_LENGTH)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
