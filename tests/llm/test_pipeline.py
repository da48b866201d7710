from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paytally.storage import materialize
from tests.llm.helpers import make_documents_df, random_text, with_conflicting_columns


def collect_stage_outputs(spark, df):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, "unused"))
        results.append(df)
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    passage = random_text(100, 60)
    clean_rows = [
        (doc_id, random_text(doc_id), "en", "plenty") for doc_id in range(10, 40)
    ]
    edge_cases = [
        (1, f"{random_text(1)}\n{passage}", "en", "few"),
        (2, f"{passage}\n{random_text(2)}", None, "few"),
        (3, f"{random_text(1)}\n{passage}", "en", "few"),
        # A near-duplicate that shares no 50-word span with the original.
        (
            4,
            random_text(10).replace(random_text(10, 40), f"{random_text(10, 40)} more"),
            "en",
            "few",
        ),
        (5, "too short", "en", "few"),
        (6, None, None, None),
        (None, random_text(7), None, None),
        clean_rows[0],
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + edge_cases)
    ).withColumn("n_chars", F.length("text").cast("long"))

    *stage_dfs, pieces_df = collect_stage_outputs(spark, docs_df)

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, span_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([1, 2, 3, 4, None, 10, *range(10, 40)])
    assert span_deduped == filtered - Counter([3])
    assert stage_dfs[1].filter("doc_id = 2").select("text", "n_chars").collect() == [
        (random_text(2), len(random_text(2)))
    ]
    assert near_deduped == span_deduped - Counter([10, 10])
    assert (
        mixed[1] == mixed[2] == mixed[None] == 3 and mixed.keys() < near_deduped.keys()
    )
    assert Counter(piece.doc_id for piece in pieces_df.collect()) == mixed


def test_empty_input_passes_through_every_stage(spark):
    assert all(
        df.isEmpty()
        for df in collect_stage_outputs(spark, make_documents_df(spark, []))
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, output, monkeypatch
):
    make_documents_df(spark, {1: random_text(1), 2: "too short"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    first_stage, *_, last_stage = corpus_pipeline.STAGES

    def fail(*_):
        raise OSError("made-up storage failure")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, (last_stage[0], fail)])
    with pytest.raises(OSError):
        corpus_pipeline.write_sequences(spark, str(tmp_path), output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(first_stage[0], fail), last_stage])

    sequences_df = spark.read.parquet(
        corpus_pipeline.write_sequences(spark, str(tmp_path), output)
    )
    assert [(row.doc_ids, len(row.ids)) for row in sequences_df.collect()] == [
        ([1], 4 * 2048)
    ]


def test_sample_run_fills_sequences_and_excludes_low_quality_documents(
    spark, sample_dir, sample_labels
):
    pieces = corpus_pipeline.run(spark, sample_dir).collect()

    assert all(
        sample_labels[piece.doc_id]["quality"]
        for piece in pieces
        if piece.doc_id in sample_labels
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
