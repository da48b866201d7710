from random import Random

import pytest

from paytally.llm import queries
from paytally.llm.quality import (
    POLICIES,
    RULE_BITS,
    STRICT_POLICY,
    QualityPolicy,
    run_rule_ablation,
    apply_policy,
    build_quality_metrics,
    keep_passing,
)
from tests.llm.brute_force import quality_measurements
from tests.llm.helpers import (
    PYTHON_OPERATORS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 21)} {random_text(3, 38)} {random_text(2, 21)}",
    "many_symbols": random_text(4).replace(" ", "# ", 9),
    "mostly_duplicate_lines": "\n".join(
        f"{random_text(seed, 40)}\nmenu\nmenu" for seed in range(5)
    ),
    "odd_word_length": random_text(5, 200).replace(" ", "extension "),
    "mostly_capitals": random_text(6).upper(),
    "few_letters": random_text(7).replace(" ", "1234 "),
    "broken_characters": random_text(8).replace(" ", "\N{REPLACEMENT CHARACTER} ", 9),
}


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    rng = Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\x00",
    ]
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "x y z x y z",
        "q\nq\n\n\nq \nq",
        "word " * 200_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]

    metrics = collect_by_id(
        build_quality_metrics(make_documents_df(spark, enumerate(texts)))
    )

    actual = [
        tuple(metrics[doc_id][name] for name in MEASUREMENTS)
        for doc_id in range(len(texts))
    ]
    assert actual == [quality_measurements(text) for text in texts]


def test_each_defect_fails_only_its_rule_and_boundary_values_pass(spark):
    boundary_texts = [
        random_text(9, 50),
        f"{random_text(2, 20)} {random_text(3, 40)} {random_text(2, 20)}",
        random_text(4).replace(" ", "# ", 8),
    ]
    texts = [*LOW_QUALITY_TEXTS.values(), *boundary_texts]

    results = collect_by_id(
        apply_policy(build_quality_metrics(make_documents_df(spark, enumerate(texts))))
    )

    assert [results[doc_id].failed_rules for doc_id in range(len(texts))] == [
        [rule] for rule in LOW_QUALITY_TEXTS
    ] + [[]] * 3
    assert all(row.kept == (not row.failed_rules) for row in results.values())


def test_applies_different_policy_to_stored_metrics_without_text(spark, output):
    build_quality_metrics(
        make_documents_df(
            spark,
            {
                1: random_text(1),
                2: f"{random_text(2, 15)} {random_text(3, 50)} {random_text(2, 15)}",
            },
        ),
        output,
    )
    metrics_df = spark.read.parquet(output)

    assert {row.doc_id: row.kept for row in apply_policy(metrics_df).collect()} == {
        1: True,
        2: True,
    }
    strict = collect_by_id(apply_policy(metrics_df, STRICT_POLICY))
    assert (strict[2].kept, strict[2].policy_version, strict[2].failed_rules) == (
        False,
        3,
        ["some_repeated_phrases"],
    )
    with pytest.raises(ValueError, match="no_such_rule"):
        QualityPolicy(4, ("no_such_rule",))


def test_ablation_matches_applying_each_policy_with_and_without_rule(spark, sample_dir):
    metrics = queries.quality_verdicts(spark, sample_dir).collect()
    masks = {policy.version: policy.mask for policy in POLICIES}

    report = queries.quality_rule_ablation(spark, sample_dir).collect()

    assert len(report) == len(POLICIES) * len(RULE_BITS)
    for row in report:
        bit, mask = RULE_BITS[row.rule], masks[row.policy_version]
        without_rule, with_rule = (
            [doc for doc in metrics if not doc.failure_bits & m]
            for m in (mask & ~bit, mask | bit)
        )
        assert row.n_decisive == len(without_rule) - len(with_rule)
        assert row.decisive_words == sum(doc.n_words for doc in without_rule) - sum(
            doc.n_words for doc in with_rule
        )
        assert row.n_failing == sum(bool(doc.failure_bits & bit) for doc in metrics)


def test_sample_results_match_brute_force_metrics_and_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    results = collect_by_id(queries.quality_verdicts(spark, sample_dir))

    assert results.keys() == sample_texts.keys()
    for doc_id, row in results.items():
        assert tuple(row[name] for name in MEASUREMENTS) == quality_measurements(
            sample_texts[doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        if doc_id in sample_labels:
            assert row.kept == (
                sample_labels[doc_id]["quality"] == 1 and not row.base_failed
            )


def test_filter_preserves_columns_and_duplicates_without_python_udfs_or_shuffle(spark):
    rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (None, random_text(2)),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))

    filtered_df = keep_passing(docs_df)

    assert filtered_df.collect() == docs_df.collect()[:3]
    plan = get_executed_plan(filtered_df)
    assert not any(operator in plan for operator in (*PYTHON_OPERATORS, "Exchange"))


def test_empty_input_returns_empty_results(spark):
    empty_df = make_documents_df(spark, [])

    assert keep_passing(empty_df).isEmpty()
    assert run_rule_ablation(build_quality_metrics(empty_df)).isEmpty()
