import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paytally.llm import queries
from paytally.llm.language import identify_languages, train_language_model
from paytally.llm.letters import normalize_to_letters
from tests.llm.helpers import make_documents_df, random_text, with_conflicting_columns

TRAINING_TEXTS = {
    "en": [
        "the quick brown fox jumps over the lazy dog",
        "there is nothing either good or bad",
        "a",
    ],
    "de": [
        "zwölf boxkämpfer jagen viktor quer über den großen deich",
        "es ist nicht alles gold was glänzt",
    ],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, text, language)
        for language, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    return train_language_model(
        make_documents_df(
            spark, [*rows, (1, "no label", None), (2, None, "fr"), (3, "", "es")]
        )
    )


def reference_code_length(training_texts, text, order=3):
    """Compute the code length in bits using PPM method C with full exclusion, one byte and one context at a time."""

    def extract_ngrams(sample):
        padded = b"\xff" * order + sample.encode()
        return [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1
    bits = 0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in context_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def count_distinct_ngrams(text, order):
    return len(
        {("?" * order + text)[start : start + order + 1] for start in range(len(text))}
    )


def test_code_lengths_match_reference_implementation(model):
    texts = ["the lazy fox", "", "a", "über alles", "язык", "zq", random_text(1)]

    expected = [
        [
            reference_code_length(TRAINING_TEXTS[language], text)
            for language in model.trees
        ]
        for text in texts
    ]

    assert list(model.trees) == ["de", "en"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"xhe", b"???", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)

    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_multi_megabyte_text_is_not_truncated(model):
    short, longer, longest = model.code_lengths(
        pa.array(["the fox " * repeats for repeats in (2, 3, 700_000)])
    )

    assert longest == pytest.approx(short + (700_000 - 2) * (longer - short), rel=1e-9)


def test_normalization_keeps_only_letters_and_word_boundaries():
    texts = pa.array(["skipped", "Ünï—code, 42  Words! ", "  next", ""]).slice(1)

    assert normalize_to_letters(texts).to_pylist() == ["ünï code words ", " next", ""]


def test_returns_one_prediction_per_edge_case_row(spark, model):
    ending_in_german = "the fox " * 1000 + "über den großen deich " * 20_000
    rows = [
        (1, "THE DOG"),
        (1, "THE DOG"),
        (None, "nicht"),
        (2, None),
        (3, ""),
        (4, "12 ?! 😀"),
        (5, ending_in_german),
    ]

    predictions = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    ).collect()

    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row.lang_pred for row in predictions] == [
        "en",
        "en",
        "de",
        "und",
        "und",
        "und",
        "de",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_invalid_utf8_bytes_are_treated_as_non_letters(spark, model):
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"the \xff dog").cast("string").alias("text")
    )

    assert identify_languages(invalid_df, model).first().lang_pred == "en"


def test_ties_break_alphabetically_and_model_is_sharded_by_max_grams(spark):
    docs = make_documents_df(
        spark, [(1, random_text(1, 2000), "b"), (2, random_text(1, 2000), "a")]
    )

    tied_model = train_language_model(docs, order=2, max_grams=500)

    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs, tied_model).collect()
    } == {("a", 0.5)}
    ngram_count = count_distinct_ngrams(random_text(1, 2000), 2)
    assert [len(tree) for tree in tied_model.trees.values()] == [
        ngram_count,
        ngram_count,
    ]
    assert tied_model.shards == math.ceil(2 * ngram_count / 500)


def test_no_ngrams_are_pruned_when_total_is_within_limit(spark):
    training = {"large": random_text(1, 150), **{f"small {i}": "abc" for i in range(9)}}

    fitted = train_language_model(
        make_documents_df(spark, [(1, text, lang) for lang, text in training.items()]),
        3,
        1100,
    )

    expected = [
        reference_code_length([training[lang]], random_text(1))
        for lang in sorted(training)
    ]
    assert fitted.code_lengths(pa.array([random_text(1)]))[0] == pytest.approx(expected)


def test_lower_order_contexts_retain_counts_of_pruned_ngrams(spark):
    text = "the " * 50 + random_text(1, 300)
    docs = make_documents_df(spark, [(1, text, "large"), (2, "abc", "small")])

    unpruned, pruned = (
        train_language_model(docs, max_grams=limit).trees for limit in (10_000, 100)
    )

    # No training text contains a question mark, so these n-grams always back off to lower-order contexts.
    ngrams = np.array(
        [
            int.from_bytes(b"?" + text[start : start + 3].encode())
            for start in range(len(text) - 2)
        ]
    )
    assert len(pruned["small"]) == 3 and len(pruned["large"]) == count_distinct_ngrams(
        text, 3
    )
    assert pruned["large"].code_lengths(ngrams) == pytest.approx(
        unpruned["large"].code_lengths(ngrams)
    )
    continuations = (int.from_bytes(b"the") << 8) + np.arange(256)
    assert np.exp2(-pruned["large"].code_lengths(continuations)).sum() == pytest.approx(
        1
    )


@pytest.mark.parametrize("order, max_grams", [(3, 10), (1, 40), (0, 20)])
def test_sharded_model_matches_unsharded_model(spark, order, max_grams):
    train_df = make_documents_df(
        spark,
        [
            (None, text, lang)
            for lang, texts in TRAINING_TEXTS.items()
            for text in texts
        ],
    )
    rows = [
        (1, "the dog"),
        (1, "the dog"),
        (1, "über alles"),
        (None, "язык"),
        (2, None),
        (3, "12"),
        (4, random_text(1)),
    ]
    docs = make_documents_df(spark, rows)
    unsharded = train_language_model(train_df, order)
    sharded = train_language_model(train_df, order, max_grams)

    expected, actual = (
        identify_languages(docs, lm).orderBy("doc_id", "bits").collect()
        for lm in (unsharded, sharded)
    )

    assert list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]
    assert sharded.shards > 1 and "trees" not in vars(sharded)


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = make_documents_df(spark, [])

    assert (
        identify_languages(
            make_documents_df(spark, {1: "text"}), train_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(empty_df, model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_documents):
    rows = queries.document_languages(spark, sample_dir).collect()

    held_out_correct = [
        row.lang_pred == sample_documents[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert len(rows) == len(sample_documents)
    assert 0.1 < len(held_out_correct) / len(rows) < 0.3
    assert np.mean(held_out_correct) >= 0.98
