"""Pack tokenized documents into training sequences using first-fit decreasing within random groups of documents.

Texts are shuffled once into groups of a fixed expected size, and each group is tokenized and packed independently.
A document is split only if it is longer than a sequence, in which case it becomes full-length chunks and a remainder.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.documents import doc_id, text_or_empty
from paytally.llm.tasks import Columns, split_batches, map_groups
from paytally.llm.tokens import (
    BYTES_PER_TOKEN_ID,
    Vocabulary,
    document_encoder,
    serialize_token_ids,
)

SEQUENCE_LENGTH = 2048
GROUP_BYTES = 4 * 1024 * 1024
PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"

# Per-document overhead added to the text size, so that a group of empty documents is also bounded.
_DOCUMENT_OVERHEAD_BYTES = 64
# A group that reaches this multiple of its expected size (e.g. skew from duplicate rows) is packed in batches.
_GROUP_OVERFLOW_FACTOR = 8
_SEQUENCE_NUMBER_BITS = 32


class _Chunk(NamedTuple):
    doc_id: int | None
    copy: int
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class CapacitySegmentTree:
    """A segment tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, in O(log n) time. Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's bin index and offset. Larger items are placed first, and ties keep their input order."""
    tree = CapacitySegmentTree(len(sizes), capacity)
    placements = {
        i: tree.place(sizes[i])
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i])
    }
    return [placements[i] for i in range(len(sizes))]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per chunk, with its token `ids`, its `start` in the document, and its `sequence_id` and `offset`.

    Every token belongs to exactly one chunk, regardless of text length, and the chunks in a sequence are contiguous.
    The result depends on `seed`, but not on row order or partitioning. Sequence ids are unique but not consecutive.

    A null or empty text produces only the end-of-document token. Duplicate rows are all packed, and `copy` numbers
    them from 0. Null ids are passed through. Other columns are ignored, and empty input produces no chunks.
    """
    if min(sequence_length, group_bytes) < 1:
        raise ValueError("sequence_length and group_bytes must be at least 1")
    texts = docs.select(doc_id(), text_or_empty())
    total_bytes = (
        texts.agg(
            F.sum(F.octet_length("text").cast("long") + _DOCUMENT_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    hashed = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    grouped = hashed.withColumn(
        "group", F.pmod("draw", F.lit(total_bytes // group_bytes + 1))
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pack_group(
        key: tuple[int, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        next_sequence_id = key[0] << _SEQUENCE_NUMBER_BITS
        all_chunks = _tokenize_and_chunk(
            batches, broadcast_vocabulary.value, sequence_length
        )
        for chunks in _batch_by_bytes(all_chunks, _GROUP_OVERFLOW_FACTOR * group_bytes):
            bins, offsets = zip(
                *first_fit_decreasing(
                    [chunk.length for chunk in chunks], sequence_length
                )
            )
            yield *zip(*chunks), [
                next_sequence_id + bin_index for bin_index in bins
            ], offsets
            next_sequence_id += max(bins) + 1

    return map_groups(grouped, ["group"], ["draw", "doc_id"], pack_group, PIECE_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into training sequences: `ids`, unpadded `n_tokens`, and per-chunk `doc_ids` and `offsets`.

    Sequences are padded to `sequence_length`, except those whose length is a power of two, which already fit a batch
    of shorter sequences.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    num_tokens = F.col("n_tokens")
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids,
            (padded_length * BYTES_PER_TOKEN_ID).cast("int"),
            F.lit(serialize_token_ids([pad_id])),
        ).alias("ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, sequence_length: int
) -> Iterator[_Chunk]:
    """Tokenize documents and split them into chunks that fit in a sequence. Duplicate rows must be adjacent."""
    encode = document_encoder(vocabulary)
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(batch["doc_id"].to_pylist(), encode(batch["text"]))
    )
    for (document_id, token_ids), duplicates in groupby(rows):
        num_tokens = len(token_ids) // BYTES_PER_TOKEN_ID
        for copy_index, _ in enumerate(duplicates):
            for start in range(0, num_tokens, sequence_length):
                end = min(start + sequence_length, num_tokens)
                yield _Chunk(
                    document_id,
                    copy_index,
                    start,
                    end - start,
                    num_tokens,
                    token_ids[start * BYTES_PER_TOKEN_ID : end * BYTES_PER_TOKEN_ID],
                )


def _batch_by_bytes(chunks: Iterable[_Chunk], max_bytes: int) -> Iterator[list[_Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.ids) + _DOCUMENT_OVERHEAD_BYTES
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
