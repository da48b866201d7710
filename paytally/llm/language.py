"""Identify a text's language as the one whose compression model encodes it in the fewest bits.

Training counts byte n-grams in all labelled texts, pre-aggregating within tasks and then grouping by language and
n-gram, so a dominant language causes no skew. No n-grams are pruned. Context trees that fit in a task are broadcast,
and scoring needs no shuffle. Larger trees are sharded by context, and each text's n-grams are shuffled to their shards.
Both paths give the same code lengths.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.documents import doc_id, valid_utf8_text
from paytally.llm.letters import normalize_to_letters
from paytally.llm.ppm import MAX_ORDER, ContextTree, ngram_mask, iter_ngram_batches
from paytally.llm.tasks import (
    Columns,
    split_batches,
    map_groups,
    map_batches,
    utf8_buffer,
)
from paytally.storage import materialize

UNDETERMINED_LANGUAGE = "und"
# Context trees use about 50 bytes per highest-order n-gram, and one task builds them for about this many at once.
MAX_NGRAMS_PER_SHARD = 2_000_000
# N-grams are sharded by the last bytes of their context. The few shorter contexts are replicated to every shard.
_SHARD_CONTEXT_DEPTH = 2
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Materialized n-gram `counts` per `lang` and `gram`, and the number of `shards` they are split into for scoring."""

    order: int
    counts: DataFrame
    shards: int

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """An unsharded context tree per language, in code point order. The trees are built on the driver."""
        return {
            lang: ContextTree(grams, self.order)
            for lang, grams in _group_counts_by_language(self.counts.toArrow()).items()
        }

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact bits to encode each text's letters and word breaks under each tree, one row per text."""
        return _compute_code_lengths(self.trees, self.order, texts)


def train_language_model(
    labelled_df: DataFrame, order: int = 3, max_grams: int = MAX_NGRAMS_PER_SHARD
) -> LanguageModel:
    """Train a model with contexts of up to `order` bytes on the full `text` of every row that has a `lang`.

    No n-grams are pruned. There is one shard per `max_grams` n-grams, which affects task memory but not predictions.
    Duplicate rows are counted each time. Rows with a null `lang` or no text are ignored, and empty input gives a model
    with no languages.
    """
    if not 0 <= order <= MAX_ORDER or max_grams < 1:
        raise ValueError(
            f"order must be from 0 to {MAX_ORDER}, and max_grams at least 1"
        )
    texts = labelled_df.select(F.col("lang").cast("string"), valid_utf8_text()).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        texts, partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    return LanguageModel(order, counts, max(math.ceil(counts.count() / max_grams), 1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the language `lang_pred` with the shortest code, its `score`, and the code's `bits`.

    The score is the language's posterior probability under a uniform prior. Ties go to the first language in code
    point order. The prediction depends only on the text, which is never truncated.

    Returns one row per input row, including duplicate rows and null ids. A text that is null or has no letters gets
    `und`, score 0 and null bits, as does every text if the model has no languages. Other columns are ignored.
    """
    texts = docs.select(doc_id(), valid_utf8_text())
    schema = "doc_id long, lang_pred string, score double, bits double"
    if model.shards > 1:
        languages, code_lengths = _compute_sharded_code_lengths(texts, model)

        def predict_from_bits(batch: pa.RecordBatch) -> Columns:
            bits = batch["bits"].flatten().to_numpy().reshape(-1, len(languages))
            return batch["doc_id"], *_predict_languages(
                languages, bits, batch["lettered"]
            )

        return map_batches(code_lengths, predict_from_bits, schema)

    broadcast_trees = docs.sparkSession.sparkContext.broadcast(model.trees)
    order = model.order

    def predict_from_text(batch: pa.RecordBatch) -> Columns:
        bits = _compute_code_lengths(broadcast_trees.value, order, batch["text"])
        return batch["doc_id"], *_predict_languages(
            list(broadcast_trees.value), bits, _has_letter(batch["text"])
        )

    return map_batches(texts, predict_from_text, schema)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}")


def _predict_languages(
    languages: list[str], bits: np.ndarray, has_letter: pa.Array
) -> Columns:
    """Return each text's predicted language, score and bits, given its row of code lengths per language."""
    if not languages:
        return (
            [UNDETERMINED_LANGUAGE] * len(bits),
            np.zeros(len(bits)),
            [None] * len(bits),
        )
    min_bits = bits.min(axis=1)
    letter_mask = has_letter.to_numpy(zero_copy_only=False)
    return (
        pa.array([*languages, UNDETERMINED_LANGUAGE]).take(
            np.where(letter_mask, bits.argmin(axis=1), len(languages))
        ),
        letter_mask / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        pa.array(min_bits, mask=~letter_mask),
    )


def _compute_code_lengths(
    trees: dict[str, ContextTree], order: int, texts: pa.Array
) -> np.ndarray:
    bits = np.zeros((len(texts), len(trees)))
    for grams, offsets in iter_ngram_batches(
        *utf8_buffer(normalize_to_letters(texts)), order
    ):
        _accumulate_code_lengths(bits, trees.values(), grams, offsets)
    return bits


def _accumulate_code_lengths(
    bits: np.ndarray,
    trees: Iterable[ContextTree],
    grams: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Add the code length of each row's n-grams, delimited by `offsets`, under each tree to `bits` in place."""
    encoded = pa.array(grams).dictionary_encode()
    unique_grams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    for lang_idx, tree in enumerate(trees):
        bits[nonempty_rows, lang_idx] += np.add.reduceat(
            tree.code_lengths(unique_grams)[indices], offsets[nonempty_rows]
        )


def _compute_sharded_code_lengths(
    texts: DataFrame, model: LanguageModel
) -> tuple[list[str], DataFrame]:
    """Return the languages, and each row's `doc_id`, per-language `bits` and whether it has a letter (`lettered`)."""
    order = model.order
    depth = min(model.order, _SHARD_CONTEXT_DEPTH)
    shard_of = partial(_assign_shards, depth, model.shards)
    suffix = F.col("gram").bitwiseAND(ngram_mask(depth)).alias("gram")
    suffix_counts = model.counts.groupBy("lang", suffix).agg(
        F.sum("count").alias("count")
    )
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        _group_counts_by_language(suffix_counts.toArrow())
    )

    def add_shard_column(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, shard_of(batch["gram"].to_numpy())

    def score_shard(
        _: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        count_batches, trees = [], []
        for batch in split_batches(batches):
            if not trees:
                count_batches.append(
                    batch.select(["lang", "gram", "count"]).drop_null()
                )
            if not (parts := batch.filter(batch["lang"].is_null())).num_rows:
                continue
            if not trees:
                shard_counts, empty = _group_counts_by_language(
                    pa.Table.from_batches(count_batches)
                ), np.empty((2, 0), np.int64)
                trees = [
                    ContextTree(shard_counts.get(lang, empty), order, shared, depth)
                    for lang, shared in broadcast_counts.value.items()
                ]
            bits = np.zeros((parts.num_rows, len(trees)))
            offsets = parts["grams"].offsets.to_numpy()
            _accumulate_code_lengths(
                bits, trees, parts["grams"].flatten().to_numpy(), offsets - offsets[0]
            )
            yield parts["doc_id"], parts["text_hash"], parts["lettered"], parts[
                "part"
            ], list(bits)

    doc_cols = ["doc_id", "text_hash", "lettered"]
    part_schema = "doc_id long, text_hash long, lettered boolean, part long"
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    text_parts = map_batches(
        hashed_texts,
        partial(_split_ngrams_by_shard, order, shard_of),
        f"{part_schema}, shard long, grams array<long>",
    )
    sharded_counts = map_batches(
        model.counts, add_shard_column, "lang string, gram long, count long, shard long"
    )
    # Count rows have a null `part`, so they sort before the text rows in their shard.
    combined = sharded_counts.unionByName(text_parts, allowMissingColumns=True)
    scored_parts = map_groups(
        combined, ["shard"], ["part"], score_shard, f"{part_schema}, bits array<double>"
    )
    unique_parts = scored_parts.groupBy(*doc_cols, "part").agg(
        F.first("bits").alias("bits"), F.count("*").alias("copies")
    )
    ordered_bits = F.sort_array(F.collect_list(F.struct("part", "bits")))["bits"]
    zeros = F.array_repeat(F.lit(0.0), len(broadcast_counts.value)).cast(
        "array<double>"
    )
    total_bits = F.aggregate(
        ordered_bits, zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
    )
    totals = unique_parts.groupBy(*doc_cols).agg(
        total_bits.alias("bits"), F.max("copies").cast("int").alias("copies")
    )
    bits_per_copy = F.explode(F.array_repeat("bits", F.col("copies"))).alias("bits")
    return list(broadcast_counts.value), totals.select(
        "doc_id", "lettered", bits_per_copy
    )


def _assign_shards(depth: int, shards: int, grams: np.ndarray) -> np.ndarray:
    return ((grams >> 8 & ngram_mask(depth)) * _HASH_MULTIPLIER >> 16) % shards


def _split_ngrams_by_shard(
    order: int, shard_of: Callable[[np.ndarray], np.ndarray], batch: pa.RecordBatch
) -> Columns:
    """Split each text's n-grams into numbered single-shard parts. An empty text gets one empty part in any shard."""
    data, offsets = utf8_buffer(normalize_to_letters(batch["text"]))
    parts = []
    for row, (start, end) in enumerate(pairwise(offsets)):
        row_parts = []
        for grams, _ in iter_ngram_batches(
            data[start:end], np.array([0, end - start]), order
        ):
            shards = shard_of(grams)
            shard_order = np.lexsort((grams, shards))
            unique_shards, shard_starts = np.unique(
                shards[shard_order], return_index=True
            )
            row_parts += zip(
                unique_shards.tolist(), np.split(grams[shard_order], shard_starts[1:])
            )
        parts += [
            (row, part_id, *part)
            for part_id, part in enumerate(row_parts or [(row, np.empty(0, np.int64))])
        ]
    rows, *part_columns = map(list, zip(*parts))
    return (
        *(
            column.take(rows)
            for column in (
                batch["doc_id"],
                batch["text_hash"],
                _has_letter(batch["text"]),
            )
        ),
        *part_columns,
    )


def _count_ngrams(order: int, batch: pa.RecordBatch) -> Columns:
    languages = []
    gram_counts = [np.empty((2, 0), np.int64)]
    for language in batch["lang"].unique():
        texts = normalize_to_letters(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        for grams, _ in iter_ngram_batches(*utf8_buffer(texts), order):
            gram_counts.append(np.stack(np.unique(grams, return_counts=True)))
            languages += [language.as_py()] * gram_counts[-1].shape[1]
    return languages, *np.concatenate(gram_counts, axis=1)


def _group_counts_by_language(counts: pa.Table) -> dict[str, np.ndarray]:
    """Map each language, in code point order, to a two-row array of its n-grams and their counts."""
    table = (
        counts.group_by("lang")
        .aggregate([("gram", "list"), ("count", "list")])
        .sort_by("lang")
    )
    return {
        language.as_py(): np.stack(
            (grams.values.to_numpy(), gram_counts.values.to_numpy())
        )
        for language, grams, gram_counts in zip(
            table["lang"], table["gram_list"], table["count_list"]
        )
    }
