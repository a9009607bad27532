"""Near-duplicate detection by Jaccard similarity of shingle sets, using MinHash and odd sketches.

Documents with identical shingle sets form one graph node. Locality-sensitive hashing (LSH) assigns
nodes to buckets by MinHash band. Candidate pairs from a bucket are filtered by odd sketch distance,
then verified against the full sets. Only connected components are needed, so a bucket is resolved
once its nodes are connected, without enumerating all its pairs. Three passes resolve all buckets:

1. Compare each node with the smallest set in its buckets. This connects near-duplicate clusters of
   any size with one exact comparison per node.
2. In unresolved buckets, count the shingles unique to one component. This gives an upper bound on
   a node's similarity to other components and prunes texts that only share a passage. Compare the
   rest with the set that has the fewest such shingles, which is closest to the common original.
3. Compare each node still outside its bucket's largest component with the whole bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import odd_sketches
from starloom.llm.corpus import utf8_bytes, row_key
from starloom.operators.components import connected_components
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.membership import prefilter_by_keys
from starloom.operators.rows import first_per_key, repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
# `shared` is an upper bound on how many of a node's shingles also occur in another component.
_NODE_COLUMNS = ("node", "component", "size", "shared", "sketch")


@materialized
def similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are tokenised on ASCII whitespace after lowercasing A-Z. A text shorter than
    `shingle_words` yields one shingle. Two texts share an edge if the Jaccard similarity of their
    64-bit shingle hashes is at least `min_percent`. There are no false positives, and a pair
    exactly at the threshold is missed with a probability of two in a million.

    `component_id` is the minimum id in the connected component, null only if all its ids are null.
    Rows with that id are marked `kept`. Null and blank texts match nothing. Duplicate input rows
    are preserved, and texts are never truncated.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    texts = docs.select(row_key().alias("key"), utf8_bytes().alias("bytes"))
    sketches = materialize(
        _compute_sketches(
            texts, shingle_words, odd_sketches.rows_per_band(min_percent / 100)
        )
    )
    unique_sketches = first_per_key(
        sketches.filter("size > 0"), ["digest"], F.isnull("key.doc_id"), "key"
    )
    nodes = materialize(
        unique_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    singletons = nodes.withColumns(
        {"component": F.col("node"), "shared": F.col("size")}
    )
    candidates = _find_unresolved_nodes(singletons)
    components = _find_components(
        candidates,
        materialize(_compute_shingle_sets(candidates, texts, shingle_words)),
        min_percent,
    )
    members = materialize(
        candidates.select("node", "key.doc_id").join(components, "node")
    )
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    members = lookup(
        members, min_doc_ids, "component", "inner", spread_by="node"
    ).select("node", "lowest")
    canonical_ids = nodes.join(members, "node", "left").select(
        "digest", F.coalesce("lowest", "key.doc_id").alias("keeper")
    )
    doc_digests = sketches.select("key.doc_id", "size", "digest")
    component_id = F.coalesce("keeper", "doc_id")
    return lookup(doc_digests, canonical_ids, "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def sketch_distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance between two odd sketches."""
    word_indices = range(odd_sketches.SKETCH_WORDS)
    return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in word_indices)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, rows_per_band: int
) -> DataFrame:
    return repartition_if_single_split(texts).mapInArrow(
        partial(
            odd_sketches.sketch_texts, shingle_words=shingle_words, rows=rows_per_band
        ),
        f"""key {texts.schema["key"].dataType.simpleString()}, digest binary, size long,
        sketch array<long>, buckets array<long>""",
    )


def _compute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `shingles` for the given nodes, filtering out all other texts at the scan."""
    filtered_texts = prefilter_by_keys(texts, F.col("key"), nodes.select("key"))
    sets = filtered_texts.select("bytes").mapInArrow(
        partial(odd_sketches.list_shingles, shingle_words=shingle_words),
        "digest binary, shingles array<long>",
    )
    node_sets = sets.dropDuplicates(["digest"]).join(
        nodes.select("digest", "node"), "digest"
    )
    return node_sets.select("node", "shingles")


def _find_components(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the `component` of every `node` that shares a bucket."""
    components, edges = candidates.select("node", "component"), None

    def merge_components(
        nodes: DataFrame, generate_pairs: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        """Verify the candidate pairs and return the nodes with updated components."""
        nonlocal components, edges
        new_edges = materialize(
            _confirmed(
                materialize(generate_pairs(nodes, min_percent)), sets, min_percent
            )
        )
        if new_edges.isEmpty():
            return nodes
        edges = new_edges if edges is None else edges.union(new_edges)
        components = materialize(
            connected_components(candidates.select("node"), edges).drop("size")
        )
        return nodes.drop("component").join(components, "node")

    unresolved = _find_unresolved_nodes(
        merge_components(
            candidates.select(*_NODE_COLUMNS, "buckets"), _pivot_candidate_pairs
        )
    )
    if not unresolved.isEmpty():
        unresolved = _with_shared_shingle_counts(unresolved, sets).filter(
            100 * F.col("shared") >= min_percent * F.col("size")
        )
        unresolved = _find_unresolved_nodes(
            merge_components(materialize(unresolved), _pivot_candidate_pairs)
        )
    if not unresolved.isEmpty():
        merge_components(unresolved, _cross_component_pairs)
    return components


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), *columns)


def _find_unresolved_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes in buckets that span multiple components, restricting `buckets` to those."""
    members = _explode_buckets(nodes, "node", "component")
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = materialize(
        members.groupBy("bucket").agg(is_mixed).filter("is_mixed").select("bucket")
    )
    hot_keys = find_hot_keys(members, "bucket", mixed_buckets)
    prefiltered = prefilter_by_keys(members, F.col("bucket"), mixed_buckets)
    node_buckets = (
        lookup(
            prefiltered,
            mixed_buckets,
            "bucket",
            "left_semi",
            spread_by="node",
            hot=hot_keys,
        )
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    return materialize(nodes.drop("buckets").join(node_buckets, "node"))


def _with_shared_shingle_counts(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Set `shared` to the number of shingles that also occur in another component of `nodes`.

    Nodes with no shared shingles are dropped.
    """
    node_shingles = sets.join(nodes.select("node", "component"), "node").select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared_shingles = materialize(
        node_shingles.groupBy("shingle")
        .agg(is_shared)
        .filter("is_shared")
        .select("shingle")
    )
    shared_counts = (
        lookup(
            node_shingles.drop("component"),
            shared_shingles,
            "shingle",
            "left_semi",
            spread_by="node",
        )
        .groupBy("node")
        .agg(F.count("*").alias("shared"))
    )
    return nodes.drop("shared").join(shared_counts, "node")


def _pivot_candidate_pairs(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Pair each node with the best-ranked eligible pivot in its buckets, if there is one."""
    members = _explode_buckets(nodes, *_NODE_COLUMNS)

    def pivot_sort_key(prefix: str) -> Column:
        size, shared, node = (
            F.col(prefix + name) for name in ("size", "shared", "node")
        )
        return F.struct(size - shared, size, node)

    pivots = materialize(first_per_key(members, ["bucket"], pivot_sort_key("")))
    best_pivot = F.min_by("other.node", pivot_sort_key("other.")).alias("b")
    return (
        _match_candidates(members, pivots, min_percent)
        .groupBy(F.col("node").alias("a"))
        .agg(best_pivot)
    )


def _cross_component_pairs(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Return all candidate pairs that span two components within a bucket.

    At least one node of each pair is outside the bucket's largest component.
    """
    members = _explode_buckets(nodes, *_NODE_COLUMNS)
    component_sizes = members.groupBy("bucket", "component").count()
    largest_component = F.max_by("component", F.struct("count", "component")).alias(
        "largest"
    )
    probes = lookup(
        members,
        materialize(component_sizes.groupBy("bucket").agg(largest_component)),
        "bucket",
        "left_semi",
        spread_by="node",
        where=F.col("component") != F.col("largest"),
    )
    endpoints = "node", "other.node"
    pairs = _match_candidates(members, materialize(probes), min_percent)
    return pairs.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()


def _match_candidates(
    members: DataFrame, probes: DataFrame, min_percent: int
) -> DataFrame:
    """Join members to probes (as `other`) by bucket, pruning by overlap bound and sketch distance."""
    max_overlap = F.least("shared", "other.shared")
    distance = sketch_distance(F.col("sketch"), F.col("other.sketch"))
    is_candidate = (
        (F.col("component") != F.col("other.component"))
        & _meets_jaccard_threshold(
            max_overlap, F.col("size"), F.col("other.size"), min_percent
        )
        & (distance <= odd_sketches.max_sketch_distance(min_percent / 100))
    )
    bucket_probes = probes.select("bucket", F.struct(*_NODE_COLUMNS).alias("other"))
    return lookup(
        members, bucket_probes, "bucket", "inner", spread_by="node", where=is_candidate
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    joined = pairs
    for join_key, other_key in ("ab", "ba"):
        # Force a sort-merge join: near-duplicate sets compress so well that file size is a poor
        # estimate of their size in memory.
        endpoint_sets = sets.toDF(join_key, f"set_{join_key}").hint("merge")
        hot_keys = find_hot_keys(pairs, join_key, endpoint_sets)
        joined = lookup(
            joined, endpoint_sets, join_key, "inner", spread_by=other_key, hot=hot_keys
        )
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    sizes = (F.size(name).cast("long") for name in ("set_a", "set_b"))
    return joined.filter(_meets_jaccard_threshold(overlap, *sizes, min_percent)).select(
        "a", "b"
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, min_percent: int
) -> Column:
    """Check whether `overlap` is at least `min_percent` of the union, `size + other_size - overlap`."""
    return (100 + min_percent) * overlap >= min_percent * (size + other_size)
