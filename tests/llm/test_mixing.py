from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paytally.llm import queries
from paytally.llm.mixing import cyclic_weights, fixed_weights, plan_mix
from tests.llm.brute_force import mix_targets, words
from tests.llm.helpers import (
    PYTHON_OPERATORS,
    make_documents_df,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)


def assert_targets_are_met(rows, weights, budget=1):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in mix_targets(sizes, weights, budget).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert list({row.target for row in source_rows}) == [pytest.approx(target)]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )


def test_sample_mix_meets_source_targets(spark, sample_dir, sample_texts):
    rows = queries.source_mix(spark, sample_dir).collect()

    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words(text)) for doc_id, text in sample_texts.items()
    }
    sources = sorted({row.source for row in rows})
    assert_targets_are_met(
        rows, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Redistributing the excess from "B" pushes "a" over its cap too.
    # Sources sort by code point, so "B" comes first; null sorts last.
    counts = {"B": 2, "a": 12, "b": 200, "é": 0, "\U0001f600": 30, None: 25}
    rows = [(None, "", None, "é")] + [
        (1000 * source_index + doc_index, random_text(doc_index, 10), None, source)
        for source_index, (source, count) in enumerate(counts.items())
        for doc_index in range(count)
    ]

    decisions = (
        plan_mix(make_documents_df(spark, rows), cyclic_weights((5, 2, 1)))
        .decisions()
        .collect()
    )

    assert_targets_are_met(decisions, dict(zip(counts, (5, 2, 1, 5, 2, 1))))
    assert {row.copies for row in decisions if row.source in ("B", "a")} == {3}


def test_skewed_sources_meet_targets_with_nested_samples_across_budgets(spark):
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("word "), (F.col("id") % 5 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 10 < 8, "hot")
        .when(F.col("id") % 10 == 8, "rare")
        .otherwise("unwanted")
        .alias("source"),
    )
    weights = {"hot": 1, "rare": 2, "unwanted": 0}

    mix = plan_mix(docs_df, fixed_weights(weights), budgets=(0, 0.13, 0.5, 1))

    previous_copies = Counter()
    for budget in mix.budgets:
        rows = mix.decisions(budget).collect()
        assert_targets_are_met(rows, weights, budget)
        copies = Counter({row.doc_id: row.copies for row in rows})
        assert previous_copies <= copies
        previous_copies = copies
    mixed_df = plan_mix(docs_df.repartition(3), fixed_weights(weights)).apply(docs_df)
    assert not any(
        operator in get_executed_plan(mixed_df)
        for operator in (*PYTHON_OPERATORS, "Sort", "hashpartitioning")
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == previous_copies


def test_preserves_columns_of_edge_case_rows_and_samples_duplicates_together(spark):
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, None, None, "x"),
        (2, "word " * 200_000, None, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))

    mixed_df = plan_mix(docs_df, cyclic_weights((1,))).apply(docs_df)

    duplicate_row, _, null_row, long_row = docs_df.collect()
    assert Counter(mixed_df.collect()) == {duplicate_row: 6, null_row: 3, long_row: 1}


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(make_documents_df(spark, []), cyclic_weights((1,)))

    assert mix.decisions().isEmpty()
    with pytest.raises(ValueError, match="budgets"):
        mix.decisions(0.5)
