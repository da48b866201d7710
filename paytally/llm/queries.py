"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and applies one operator."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.documents import is_held_out
from paytally.llm.language import identify_languages, train_language_model
from paytally.llm.line_dedup import deduplicate_lines
from paytally.llm.main_text import bootstrap_labels, extract_main_text, train_extractor
from paytally.llm.minhash import SimilarityConfig
from paytally.llm.mixing import cyclic_weights, plan_mix
from paytally.llm.near_dedup import find_near_duplicate_groups
from paytally.llm.neighbours import build_index, choose_pruning_factor, search_index
from paytally.llm.packing import pack_documents
from paytally.llm.quality import (
    BASE_POLICY,
    run_rule_ablation,
    apply_policy,
    build_quality_metrics,
)
from paytally.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from paytally.llm.tokens import Vocabulary
from paytally.llm.toxicity import score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_ID_STEP = 20
NEIGHBOURS_PER_QUERY = 20


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level tokenizer used for packing, from `tokenizer_dir` or the `TOKENIZER_DIR` env variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.from_file(Path(directory, TOKENIZER_FILE), END_OF_DOCUMENT_ID)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return _move_columns_first(
        predictions.withColumn("held_out", is_held_out()), "doc_id", "held_out"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        _read_table(spark, data_dir, "documents"), load_word_vocabulary()
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and other boilerplate."""
    pages = _read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, train_extractor(bootstrap_labels(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules, and whether it passes the standard policy."""
    results = apply_policy(
        build_quality_metrics(_read_table(spark, data_dir, "documents"))
    )
    return _move_columns_first(
        results.withColumn("base_failed", ~BASE_POLICY.passes()),
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and quality rule, count the documents and words that only that rule would filter out."""
    return run_rule_ablation(
        build_quality_metrics(_read_table(spark, data_dir, "documents"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those that match a known pattern."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        F.sha2(
            serialize_spans(filter_spans_by_kind(*KNOWN_SECRET_PATTERNS)), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line runs, fifty-word passages and very common lines, and report what was removed."""
    removed_count = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
    )
    return deduplicate_lines(_read_table(spark, data_dir, "documents")).withColumn(
        "n_removed_lines", removed_count.cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document with cyclic 5:2:1 source weights, keeping the total corpus size."""
    return plan_mix(
        _read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).decisions()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with evidence. Labels in the 20% `held_out` split are not used."""
    labels = _read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = score_toxicity(_read_table(spark, data_dir, "documents"), labels)
    predictions = scores.withColumns(
        {"held_out": is_held_out(), "predicted": (F.col("score") >= 0.5).cast("int")}
    )
    return _move_columns_first(predictions, "doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether to keep it."""
    return find_near_duplicate_groups(
        _read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, at a recall of about 0.97."""
    vectors = _read_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return search_index(
        index,
        queries,
        NEIGHBOURS_PER_QUERY,
        choose_pruning_factor(index, queries, NEIGHBOURS_PER_QUERY),
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.select(
        *leading_cols, *(name for name in df.columns if name not in leading_cols)
    )
