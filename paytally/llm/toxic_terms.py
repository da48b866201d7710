"""Select and count the terms used as features for toxicity scoring.

Only a few words make a text toxic, so cosine similarity over all words mostly measures topic. The vectors therefore
contain only terms associated with the label, as in Yang and Pedersen, "A Comparative Study on Feature Selection in
Text Categorization", ICML 1997. A term is a word, or a stem such as `idio*` that matches all longer words with that
prefix.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.letters import normalize_to_letters
from paytally.llm.tasks import Columns, map_batches
from paytally.storage import materialize

SHORTEST_STEM = 3
LONGEST_STEM = 9
LONGEST_WORD = 40
# Critical value of the likelihood ratio statistic at p = 0.005.
SIGNIFICANCE_THRESHOLD = 7.88
# The maximum number of top terms per toxic example, and their minimum odds as a fraction of its best term's odds.
NAMED_PER_EXAMPLE, NAMED_SHARE = 3, 0.25


def terms_of(word: str) -> list[str]:
    """Return a word's stems, plus the word itself unless it is longer than `LONGEST_WORD`."""
    stems = [
        f"{word[:length]}*"
        for length in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1))
    ]
    return [*stems, word] if len(word) <= LONGEST_WORD else stems


def select_terms(examples: DataFrame) -> list[str]:
    """Select the terms in `text` that predict the `toxic` label. `examples` must be materialized and unique by `doc_id`.

    Candidates are terms that are significantly more frequent in toxic examples. A candidate is kept if it ranks first
    in some example, or is a runner-up to two different top terms. This excludes the harmless words of a heavily
    duplicated toxic text. Each toxic example contributes at most `NAMED_PER_EXAMPLE` terms, which bounds the result size.
    """
    top_terms = _select_top_terms_per_example(
        examples.filter("toxic"), _compute_candidate_odds(examples)
    )
    selected_terms = (
        top_terms.select(
            F.explode("terms").alias("term"), F.get("terms", 0).alias("leader")
        )
        .groupBy("term")
        .agg(F.min("leader").alias("one"), F.max("leader").alias("another"))
        .filter("term = one OR one != another")
    )
    return sorted(row.term for row in selected_terms.select("term").collect())


def count_terms(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[list[list[int]], list[list[int]]]:
    """For each text, return the sorted vocabulary indices of the terms it contains, and their counts."""
    term_to_index = {term: index for index, term in enumerate(vocabulary)}
    prefixes = {term[:SHORTEST_STEM] for term in vocabulary}
    words = pc.ascii_split_whitespace(normalize_to_letters(texts))
    encoded = words.flatten().dictionary_encode()
    matches = [
        (
            [term_to_index[term] for term in terms_of(word) if term in term_to_index]
            if word[:SHORTEST_STEM] in prefixes
            else None
        )
        for word in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    codes = encoded.indices.to_numpy()
    has_match = np.fromiter(map(bool, matches), bool, len(matches))[codes]

    counters = [Counter() for _ in range(len(texts))]
    for row, code in zip(
        pc.list_parent_indices(words).to_numpy()[has_match].tolist(),
        codes[has_match].tolist(),
    ):
        counters[row].update(matches[code])
    terms = [sorted(counter) for counter in counters]
    return terms, [
        [counter[term] for term in doc_terms]
        for doc_terms, counter in zip(terms, counters)
    ]


def _compute_candidate_odds(examples: DataFrame) -> DataFrame:
    """Return each significant `term` with its `odds`, the smoothed ratio of toxic to clean examples containing it."""
    batch_counts = map_batches(
        examples, _count_terms_by_label, "term string, toxic long, clean long"
    )
    frequencies = materialize(
        batch_counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    # Require significance against both example totals and term totals, or a term might only indicate longer texts.
    example_totals = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    term_totals = frequencies.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all((*example_totals, *term_totals)):
        return examples.sparkSession.createDataFrame([], "term string, odds double")
    scored = frequencies.withColumn(
        "rating",
        F.least(
            _likelihood_ratio_statistic(*example_totals),
            _likelihood_ratio_statistic(*term_totals),
        ),
    )
    odds = (F.col("toxic") / (F.col("clean") + 1)).alias("odds")
    return materialize(
        scored.filter(F.col("rating") >= SIGNIFICANCE_THRESHOLD).select("term", odds)
    )


def _count_terms_by_label(batch: pa.RecordBatch) -> Columns:
    clean_counts, toxic_counts = Counter(), Counter()
    for text, is_toxic in zip(
        normalize_to_letters(batch["text"]).to_pylist(), batch["toxic"].to_pylist()
    ):
        (toxic_counts if is_toxic else clean_counts).update(
            {term for word in set(text.split()) for term in terms_of(word)}
        )
    terms = list(toxic_counts.keys() | clean_counts.keys())
    return (
        terms,
        [toxic_counts.get(term, 0) for term in terms],
        [clean_counts.get(term, 0) for term in terms],
    )


def _likelihood_ratio_statistic(total_toxic: int, total_clean: int) -> Column:
    """Return the G-test statistic of a term's counts against the totals, or 0 unless the term skews toxic."""
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    cells = (
        (toxic, pooled_rate * total_toxic),
        (clean, pooled_rate * total_clean),
        (total_toxic - toxic, (1 - pooled_rate) * total_toxic),
        (total_clean - clean, (1 - pooled_rate) * total_clean),
    )
    statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    return F.when(
        (toxic > 1) & (toxic > pooled_rate * total_toxic), statistic
    ).otherwise(0)


def _select_top_terms_per_example(
    examples: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each example's top candidates as `terms`, in descending order of odds and with at most one per word."""
    terms = map_batches(
        examples.select("doc_id", "text"),
        _extract_terms,
        "doc_id long, word int, terms array<string>",
    )
    rank_key = F.struct("odds", F.length("term").alias("length"), "term")
    ranked = (
        terms.select("doc_id", "word", F.explode("terms").alias("term"))
        .join(candidates, "term")
        .groupBy("doc_id", "word")
        .agg(F.max(rank_key).alias("best"))
        .groupBy("doc_id")
        .agg(
            F.slice(
                F.sort_array(F.collect_set("best"), asc=False), 1, NAMED_PER_EXAMPLE
            ).alias("ranked")
        )
    )
    top_candidates = F.filter(
        "ranked",
        lambda candidate: candidate["odds"] >= NAMED_SHARE * F.col("ranked")[0]["odds"],
    )
    return ranked.select(top_candidates["term"].alias("terms"))


def _extract_terms(batch: pa.RecordBatch) -> Columns:
    doc_ids, word_indices, terms = [], [], []
    for doc_id, text in zip(
        batch["doc_id"].to_pylist(), normalize_to_letters(batch["text"]).to_pylist()
    ):
        unique_words = dict.fromkeys(text.split())
        doc_ids += [doc_id] * len(unique_words)
        word_indices += range(len(unique_words))
        terms += map(terms_of, unique_words)
    return doc_ids, word_indices, terms
