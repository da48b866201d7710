"""Group near-duplicate documents with MinHash LSH and keep one document per group.

1. Compute a sketch for each text once. Texts with identical shingle sets collapse into one node.
2. Skip nodes that share no LSH bucket with another node. Only the remaining candidates' texts are read again.
3. Compare each candidate with one anchor, the most central node in its largest bucket. This resolves a cluster
   of near duplicates (a `family`) in linear time, regardless of its size.
4. In buckets that still contain several families, compare nodes in tiles of bounded size: first by signature,
   then by full shingle set. Each tile produces a spanning forest rather than all matching pairs.
5. Compute connected components from the edges with alternating large-star and small-star steps.

No candidate is dropped, so the cost of step 4 grows with a bucket's unresolved node count times its size.
The bucket tables grow with the corpus and are never broadcast. They are materialized before joining so that
adaptive query execution can split partitions skewed by a hot bucket or anchor.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from paytally.llm.documents import DOCUMENT_KEY_TYPE, document_key, text_or_empty
from paytally.llm.minhash import (
    SimilarityConfig,
    compute_intersection_sizes,
    label_connected_components,
)
from paytally.llm.tasks import (
    Columns,
    map_groups,
    map_batches,
    utf8_buffer,
    utf8_values,
)
from paytally.operators.components import connected_components
from paytally.storage import Materializer, materialize, temporary_tables

# A tile is a pair of blocks. This caps the expected nodes per block; blocks hold fewer if their shingle sets are large.
MAX_NODES_PER_BLOCK = 512
_SHINGLES_PER_NODE = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = MAX_NODES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` (whether it has its component's first id).

    Only ASCII letters are lowercased, and long texts are never truncated. Every match is verified on the full sets
    of 64-bit shingle hashes. `component_id` is the smallest id in the connected component, including the row's own.

    The output has one row per input row, and duplicate rows get the same result. A text that is null or has no words
    matches nothing. Different texts with the same id are separate documents. Null ids sort last, so `component_id` is
    null only if every id in the component is null. Other columns are ignored, and empty input produces no rows.
    """
    row_id = F.col("key.doc_id")
    root_id = F.col("root.doc_id")
    return _with_component_roots(docs, similarity, block_nodes).select(
        row_id,
        "n_shingles",
        root_id.alias("component_id"),
        row_id.eqNullSafe(root_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = MAX_NODES_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id in each component of `find_near_duplicate_groups`, with all its columns.

    If several rows have that document's id and text, an arbitrary one is kept.
    """
    duplicate_keys = (
        _with_component_roots(docs, similarity, block_nodes)
        .filter(F.col("key") != F.col("root"))
        .select("key")
    )
    distinct_docs = docs.select(
        document_key(), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    return distinct_docs.join(duplicate_keys.distinct(), "key", "left_anti").select(
        "document.*"
    )


def _with_component_roots(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `root`, the smallest key in its connected component."""
    if block_nodes < 1:
        raise ValueError("block_nodes must be at least 1")
    texts = docs.select(document_key(), text_or_empty())
    schema = (
        f"key {DOCUMENT_KEY_TYPE}, n_shingles long, digest binary, buckets array<long>"
    )
    with temporary_tables(docs.sparkSession) as store:
        sketches = store(
            map_batches(texts, partial(_compute_sketches, similarity), schema)
        )
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        nodes = store(
            non_empty.groupBy("digest").agg(
                F.min("key").alias("node"), F.first("buckets").alias("buckets")
            )
        )

        candidates = store(
            _compare_with_anchors(
                _find_lsh_candidates(nodes, texts, store), similarity, store
            )
        )
        tile_edges = _find_edges_within_tiles(
            _assign_tiles(candidates, block_nodes, store), candidates, similarity
        )
        edges = (
            candidates.select("node", F.col("family").alias("other"))
            .union(tile_edges)
            .filter("node != other")
        )
        roots = connected_components(
            edges.selectExpr(
                "greatest(node, other) AS high", "least(node, other) AS low"
            )
        )

        digest_roots = nodes.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        labelled = non_empty.join(store(digest_roots), "digest").select(
            "key", "n_shingles", "root"
        )
        return materialize(
            labelled.union(
                sketches.filter(F.col("n_shingles") == 0).select(
                    "key", "n_shingles", "key"
                )
            )
        )


def _compute_sketches(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    shingle_sets = [similarity.shingles(text) for text in utf8_values(batch["text"])]
    buckets = [
        similarity.buckets(similarity.signature(s)) if len(s) else None
        for s in shingle_sets
    ]
    return (
        batch["key"],
        [len(s) for s in shingle_sets],
        [xxh3_128_digest(s.tobytes()) for s in shingle_sets],
        buckets,
    )


def _find_lsh_candidates(
    nodes: DataFrame, texts: DataFrame, store: Materializer
) -> DataFrame:
    """Return nodes that share a bucket, with their text, `shared` buckets, largest bucket (`home`) and `centrality`."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = (
        node_buckets.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(
            F.collect_list("bucket").alias("shared"),
            F.max(F.struct("size", "bucket"))["bucket"].alias("home"),
            F.sum("size").alias("centrality"),
        )
    )
    return store(
        texts.withColumnRenamed("key", "node")
        .dropDuplicates(["node"])
        .join(candidates, "node")
    )


def _compare_with_anchors(
    candidates: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Add each candidate's signature and `family`: its anchor if the two match, otherwise the candidate itself."""
    most_central_node = F.min(F.struct(-F.col("centrality"), "node"))["node"]
    anchors = (
        candidates.withColumn("home", F.explode("shared"))
        .groupBy("home")
        .agg(most_central_node.alias("anchor"))
    )
    anchor_texts = candidates.select(
        F.col("node").alias("anchor"), F.col("text").alias("anchor_text")
    )
    pairs = candidates.join(store(anchors).hint("shuffle_hash"), "home").join(
        anchor_texts, "anchor"
    )

    def compare_batch(batch: pa.RecordBatch) -> Columns:
        cached_shingles = lru_cache(maxsize=None)(similarity.shingles)
        node_sets, anchor_sets = (
            list(map(cached_shingles, utf8_values(batch[name])))
            for name in ("text", "anchor_text")
        )
        is_match = [
            similarity.links(
                len(np.intersect1d(node_set, anchor_set, assume_unique=True)),
                len(node_set),
                len(anchor_set),
            )
            for node_set, anchor_set in zip(node_sets, anchor_sets)
        ]
        signatures = [
            similarity.signature(s).astype(np.uint8).tobytes() for s in node_sets
        ]
        return (
            *batch.select(["node", "anchor", "text", "shared"]).columns,
            list(map(len, node_sets)),
            signatures,
            is_match,
        )

    passthrough_schema = f"node {DOCUMENT_KEY_TYPE}, anchor {DOCUMENT_KEY_TYPE}, text string, shared array<long>"
    compared = map_batches(
        pairs,
        compare_batch,
        f"{passthrough_schema}, n_shingles long, signature binary, linked boolean",
    )
    family = F.when(F.col("linked"), F.col("anchor")).otherwise(F.col("node"))
    return compared.withColumn("family", family).drop("anchor", "linked")


def _find_edges_within_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect similar nodes from different families within each tile.

    The nodes that pass a tile's prefilter form a candidate group, identified by `case`. The same group often appears
    in many bands, so groups are deduplicated and verified only once.
    """
    prefilter = partial(_prefilter_tile, similarity)
    verify = partial(_verify_candidate_group, similarity)
    groups = map_groups(
        tiles,
        ["bucket", "left", "right"],
        ["node"],
        prefilter,
        f"case long, node {DOCUMENT_KEY_TYPE}",
    )
    with_texts = groups.distinct().join(candidates.select("node", "text"), "node")
    return map_groups(
        with_texts,
        ["case"],
        ["node"],
        verify,
        f"node {DOCUMENT_KEY_TYPE}, other {DOCUMENT_KEY_TYPE}",
    )


def _assign_tiles(
    candidates: DataFrame, block_nodes: int, store: Materializer
) -> DataFrame:
    """Hash-partition each multi-family bucket into blocks and replicate its nodes to their tiles (`left`, `right`).

    The blocks of the family with the largest total weight are numbered last and are never paired with each other.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / (block_nodes * _SHINGLES_PER_NODE))

    weight = F.least(
        F.greatest("n_shingles", F.lit(_SHINGLES_PER_NODE)),
        F.lit(block_nodes * _SHINGLES_PER_NODE),
    )
    weighted = candidates.withColumns(
        {"family": F.xxhash64("family"), "weight": weight}
    )
    node_buckets = weighted.select(
        "node", "signature", "family", "weight", F.explode("shared").alias("bucket")
    )
    family_weights = node_buckets.groupBy("bucket", "family").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = family_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "family"))["family"].alias("main_family"),
        count_blocks(F.max("weight")).alias("main_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    unresolved = node_buckets.join(
        store(bucket_stats.filter(F.col("other_blocks") > 0)).hint("shuffle_hash"),
        "bucket",
    )

    in_main_family = F.col("family") == F.col("main_family")
    node_hash = F.xxhash64("node")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_main_family, other_blocks + F.pmod(node_hash, F.col("main_blocks"))
    ).otherwise(F.pmod(node_hash, other_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_family, other_blocks).otherwise(
            other_blocks + F.col("main_blocks")
        )
        - 1,
    )
    replicated = unresolved.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tile_key = (
        "bucket",
        F.least("block", "partner").alias("left"),
        F.greatest("block", "partner").alias("right"),
    )
    return replicated.select(
        *tile_key, "block", "node", node_hash.alias("draw"), "family", "signature"
    )


def _prefilter_tile(
    similarity: SimilarityConfig,
    tile: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the tile's nodes whose signature is similar to that of a node from another family in the paired block."""
    rows = pa.concat_batches(list(batches))
    signatures = utf8_buffer(rows["signature"])[0].reshape(rows.num_rows, -1)
    families = rows["family"].to_numpy()
    blocks = rows["block"].to_numpy()
    _, left, right = tile
    right_indices = np.flatnonzero(blocks == right)
    is_candidate = np.zeros(rows.num_rows, bool)
    right_signatures = signatures[right_indices]
    right_families = families[right_indices]
    for left_index in np.flatnonzero(blocks == left):
        match_counts = (right_signatures == signatures[left_index]).sum(
            axis=1, dtype=np.int32
        )
        similar_indices = right_indices[
            (match_counts >= similarity.least_agreement)
            & (right_families != families[left_index])
        ]
        if len(similar_indices):
            is_candidate[left_index] = is_candidate[similar_indices] = True
    if num_candidates := int(is_candidate.sum()):
        group_id = (
            xxh3_64_intdigest(rows["draw"].to_numpy()[is_candidate].tobytes()) >> 1
        )
        yield [group_id] * num_candidates, rows["node"].filter(is_candidate)


def _verify_candidate_group(
    similarity: SimilarityConfig, _: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare a group by exact Jaccard similarity and yield an edge from each non-root node to its component's root."""
    rows = pa.concat_batches(list(batches))
    intersection_sizes = compute_intersection_sizes(
        [similarity.shingles(text) for text in utf8_values(rows["text"])]
    )
    set_sizes = intersection_sizes.diagonal()
    labels = label_connected_components(
        similarity.links(intersection_sizes, set_sizes[:, None], set_sizes)
    )
    if len(non_roots := np.flatnonzero(labels != np.arange(len(labels)))):
        yield rows["node"].take(non_roots), rows["node"].take(labels[non_roots])
