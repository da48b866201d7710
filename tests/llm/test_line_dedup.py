import re
from random import Random

import pytest

from paytally.llm import passages, queries
from paytally.llm.line_dedup import (
    DuplicateThresholds,
    deduplicate_lines,
    drop_repeated_lines,
)
from paytally.storage import materialize
from tests.llm.brute_force import remove_repeated_runs
from tests.llm.helpers import (
    collect_by_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def collect_texts(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_removes_long_duplicate_runs_and_keeps_short_ones(spark):
    paragraph = random_text(1, 50)
    short_paragraph = random_text(2, 49)
    texts = {
        1: f"one\ntwo\nthree\nfour\n{paragraph}\nx\n{short_paragraph}",
        2: "start\none\n\n two\r\nthree\nfour\n\nend",
        3: "one\ntwo\nother\nthree\nfour",
        4: f"before\n{paragraph}\nbetween\n{short_paragraph}",
        5: "a\nb\nc\nmiddle\na\nb\nc",
    }

    result = collect_by_id(deduplicate_lines(make_documents_df(spark, texts)))

    assert {doc_id: row.text for doc_id, row in result.items()} == {
        **texts,
        2: "start\n\nend",
        4: f"before\nbetween\n{short_paragraph}",
        5: "a\nb\nc\nmiddle",
    }
    runs = {
        doc_id: list(map(tuple, row.removed_runs)) for doc_id, row in result.items()
    }
    assert runs == {
        1: [],
        2: [(1, 5, 1, 0)],
        3: [],
        4: [(1, 1, 1, 4)],
        5: [(4, 6, 5, 0)],
    }


@pytest.mark.parametrize("min_lines, min_words", [(3, 12), (5, 20), (1, 50)])
def test_winnowing_finds_all_duplicates_among_high_frequency_lines(
    spark, min_lines, min_words
):
    rng = Random(min_lines)
    lines = [
        "",
        " ",
        *(random_text(seed, rng.choice((1, 1, 2, 6, 12))) for seed in range(9)),
    ]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randrange(20)))
        for doc_id in range(150)
    }

    result = deduplicate_lines(
        make_documents_df(spark, texts), DuplicateThresholds(min_lines, min_words)
    )

    assert collect_texts(result) == remove_repeated_runs(texts, min_lines, min_words)


def test_removes_duplicate_passages_regardless_of_line_boundaries(spark):
    head = random_text(1, 15)
    middle = random_text(2, 20)
    tail = random_text(3, 15)
    short = random_text(4, 49)
    texts = {
        1: f"first {head}\n{middle}\n{tail} last\nthen {short} stop",
        2: f"two {head}\n{middle}\n{tail} ends",
        3: f"top\nall in {head} {middle} {tail} one line\nbottom",
        4: f"above\n{head} {middle}\n\n{tail} rest",
        5: f"start {head} {middle} {tail}\nbelow",
        6: f"too {short} short",
        7: f"{head} {middle} {tail}",
    }

    result = collect_by_id(deduplicate_lines(make_documents_df(spark, texts)))

    deduped_texts = {
        2: "two ends",
        3: "top\nall in one line\nbottom",
        4: "above\nrest",
        5: "start\nbelow",
        7: "",
    }
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        **texts,
        **deduped_texts,
    }
    assert [
        list(map(tuple, result[doc_id].removed_passages)) for doc_id in (1, 2, 3)
    ] == [[], [(1, 50)], [(3, 52)]]


def test_keeps_only_first_occurrence_of_short_boilerplate_line(spark):
    texts = {
        doc_id: f"own {doc_id}\nshare this page" + "\nless common" * (doc_id < 99)
        for doc_id in range(100)
    }

    result = collect_texts(deduplicate_lines(make_documents_df(spark, texts)))

    assert result == {
        n: text.replace("\nshare this page", "") if n else text
        for n, text in texts.items()
    }


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert collect_texts(
        queries.deduplicated_lines(spark, sample_dir)
    ) == remove_repeated_runs(sample_texts)


def test_edge_case_rows_keep_their_columns_and_only_emptied_documents_are_dropped(
    spark,
):
    run = "one\ntwo\nthree"
    rows = [
        (None, f"{run}\nno id"),
        (1, run),
        (1, run),
        (2, run),
        (3, None),
        (4, ""),
        (5, "same\n" * 30_000 + "last"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))

    deduped_df = drop_repeated_lines(docs)

    expected = [
        (None, "no id"),
        (1, run),
        (1, run),
        (3, None),
        (4, ""),
        (5, "same\nlast"),
    ]
    assert sorted(deduped_df.collect(), key=repr) == sorted(
        with_conflicting_columns(make_documents_df(spark, expected)).collect(), key=repr
    )
    assert deduped_df.dtypes == docs.dtypes


def test_winnowing_uses_whole_stage_codegen_within_jit_limit(
    spark, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        passages,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )

    deduplicate_lines(make_documents_df(spark, {1: random_text(1)}))

    for df in materialized_dfs:
        df.explain()
        df.explain("codegen")
    plans = capsys.readouterr().out
    assert re.search(r"\*\(\d+\) Generate posexplode\(hashes", plans)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plans))) < 8000


def test_line_comparison_normalizes_ascii_whitespace(spark):
    texts = {
        1: "a b\nc d\ne f",
        2: " a \t b\r\n\x0b\nc\x0cd  \ne   f\nown",
        3: "a\xa0b\nc d\ne f",
        4: "ab\nc d\ne f",
    }

    assert collect_texts(deduplicate_lines(make_documents_df(spark, texts))) == {
        **texts,
        2: "own",
    }


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).isEmpty()
