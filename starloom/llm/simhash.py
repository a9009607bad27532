"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

With a single tree over all fingerprints, every probe would visit a large share of the nodes, so
fingerprints are sharded first. However the bits are split into fields, two fingerprints within the
radius differ in at most `radius` fields. Each combination of matching fields and their values
defines a shard (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
Each shard builds one tree of bounded size, or several if it is oversized, and each tree is joined
to its shard's probes. Trees are stored as rows, so Spark broadcasts them when their measured size
allows and shuffles them otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import bk_trees
from starloom.llm.bk_trees import BITS
from starloom.llm.blocks import (
    PackedStrings,
    split_batches,
    offsets,
    concat_ranges,
    segment_sums,
)
from starloom.llm.corpus import utf8_bytes, row_key, unique_column_name
from starloom.operators.components import connected_components
from starloom.operators.lookup import lookup
from starloom.operators.rows import repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_NODES = 512
HASH_SEED = 42
_MAX_AGREEING_FIELDS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than one shingle
    is treated as a single shingle, and null or blank texts have fingerprint 0. Fingerprints within
    a Hamming distance of `max_distance` are connected. `component_id` is the lowest id in the
    connected component, and is null only if all of its ids are null. Duplicate rows are preserved.
    `tree_nodes` limits the size of each tree and does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_distance, tree_nodes).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, choosing the lowest id (nulls last)."""
    key_col = unique_column_name(docs, "key")
    assignments = _assign_components(docs, shingle_words, max_distance, TREE_NODES)
    canonical_keys = assignments.filter("key = keeper").select(
        F.col("key").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )


@materialized
def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tree_nodes: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper` (its component's canonical row key)."""
    if shingle_words < 1 or not 0 <= radius < BITS // 2:
        raise ValueError(
            f"shingles need a word, and the distance must be 0 to {BITS // 2 - 1}"
        )
    texts = docs.select(row_key().alias("key"), utf8_bytes().alias("bytes"))
    doc_fingerprints = materialize(
        repartition_if_single_split(texts).mapInArrow(
            partial(_compute_fingerprints, shingle_words=shingle_words),
            f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long",
        )
    )
    rank = F.struct(F.isnull("key.doc_id").alias("is_null"), "key")
    fingerprint_ranks = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    nodes = fingerprint_ranks.select("fingerprint")
    components = connected_components(nodes, _find_edges(nodes, radius, tree_nodes))
    connected = materialize(
        components.filter("size > 1").join(fingerprint_ranks, "fingerprint")
    )
    min_ranks = connected.groupBy("component").agg(F.min("rank").alias("best"))
    connected = lookup(
        connected.select("fingerprint", "component"), min_ranks, "component", "inner"
    )
    canonical_keys = fingerprint_ranks.join(connected, "fingerprint", "left").select(
        "fingerprint", F.coalesce("best", "rank")["key"].alias("keeper")
    )
    return lookup(doc_fingerprints, canonical_keys, "fingerprint", "inner")


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    for block in split_batches(batches, "bytes"):
        words, bounds = PackedStrings.of(block["bytes"]).lower().words()
        delimited = PackedStrings.of(
            pc.binary_join_element_wise(words.to_arrow(), empty, space)
        )
        widths = np.minimum(np.diff(bounds), shingle_words)
        counts = np.where(widths > 0, np.diff(bounds) - widths + 1, 0)
        first_word_idx = concat_ranges(bounds[:-1], counts)
        starts = delimited.bounds[first_word_idx]
        ends = delimited.bounds[first_word_idx + np.repeat(widths, counts)] - 1
        slices = map(slice, starts.tolist(), ends.tolist())
        shingles = map(delimited.data.tobytes().__getitem__, slices)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )

        fingerprints = np.zeros(len(block), np.uint64)
        doc_bounds = offsets(counts)
        for bit in np.arange(BITS, dtype=np.uint64):
            votes = segment_sums(hashes >> bit & np.uint64(1), doc_bounds).view(
                np.int64
            )
            fingerprints |= (2 * votes > counts).astype(np.uint64) << bit
        yield pa.record_batch(
            {"key": block["key"], "fingerprint": fingerprints.view(np.int64)}
        )


def shard_masks(n_fingerprints: int, radius: int, tree_nodes: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    Larger inputs get more and wider masks, so that a typical shard still fits in one tree.
    """
    for n_matching in range(1, _MAX_AGREEING_FIELDS + 1):
        n_fields = radius + n_matching
        if n_fingerprints >> (BITS // n_fields * n_matching) <= tree_nodes // 2:
            break
    field_bounds = [BITS * field // n_fields for field in range(n_fields + 1)]
    field_masks = [(1 << high) - (1 << low) for low, high in pairwise(field_bounds)]
    return [sum(subset) for subset in combinations(field_masks, n_matching)]


def _find_edges(nodes: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within the radius."""
    masks = np.array(shard_masks(nodes.count(), radius, tree_nodes), np.uint64).view(
        np.int64
    )
    shard_members = nodes.withColumn("mask", F.explode(F.lit(masks))).select(
        "fingerprint", F.expr("xxhash64(mask, fingerprint & mask) AS shard")
    )
    tree_counts = shard_members.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_nodes).alias("trees")
    )
    oversized_shards = materialize(tree_counts.filter("trees > 1"))
    tree_inputs = (
        lookup(shard_members, oversized_shards, "shard", spread_by="fingerprint")
        .fillna({"trees": 1})
        .groupBy(
            "shard", "trees", F.pmod(F.xxhash64("fingerprint"), "trees").alias("tree")
        )
        .agg(
            F.collect_list("fingerprint").alias("fingerprints"),
            F.count("*").alias("nodes"),
        )
        .filter("nodes > 1 OR trees > 1")
    )
    schema = f"{tree_inputs.schema.toDDL()}, parents array<int>, edges array<tinyint>"
    trees = materialize(tree_inputs.mapInArrow(bk_trees.grow_trees, schema))

    # Each tree is probed by its own fingerprints and by those of later trees in the same shard.
    replicated_trees = trees.withColumn(
        "prober", F.explode(F.sequence("tree", F.col("trees") - 1))
    )
    probes = trees.select(
        "shard",
        F.col("tree").alias("prober"),
        F.explode(F.sequence(F.lit(0), "tree")).alias("tree"),
        F.col("fingerprints").alias("probes"),
    )
    # A search also builds an edge table for every node, which costs about `BITS` extra probes.
    comparisons = F.col("nodes") * (F.size("probes") + BITS)
    searches = replicated_trees.join(probes, ["shard", "tree", "prober"]).withColumn(
        "comparisons", comparisons
    )
    return searches.mapInArrow(
        partial(bk_trees.search_trees, radius=radius), "a long, b long"
    )
