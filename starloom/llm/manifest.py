"""Merkle manifest: a root digest that identifies a corpus, and an inclusion proof for each row.

Each language has a tree over its rows, and a top-level tree combines their subroots into the root.
All digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated digests.

The trees are evaluated by time-forward processing; see `sweeps`. To avoid processing a whole tree
in one task, trees are split into bands of a few levels, and each band into blocks (its subtrees).
Spark's sorted shuffle acts as the external priority queue for a band. The forward sweep runs
bottom-up, one band at a time, passing digests to parents. The backward sweep runs top-down, passing
each node its proof, which is the common suffix of the proofs of all its descendant leaves. Only
block-level proofs are shuffled; document text never is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm import sweeps
from starloom.llm.sweeps import LABEL_COLUMNS
from starloom.operators.lookup import lookup
from starloom.operators.numbering import number_rows
from starloom.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
BAND_LEVELS = 3
_MAX_BLOCK_LEAVES = 1 << 16


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Hash a row, encoding each field as `<byte length>:<value>`, or as `-` if it is null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    carried: Mapping[str, Column] | None = None,
    fan_out: int = FAN_OUT,
    band_levels: int = BAND_LEVELS,
) -> DataFrame:
    """Return `doc_id`, `leaf`, `subroot`, `root`, `proof` and the `carried` columns for each row.

    Within each `lang`, leaves are sorted by ascending id (nulls first), then by digest; duplicate
    rows each get a leaf. Nodes are grouped under parents `fan_out` at a time until one remains; a
    partial last group also gets a parent, even if it has only one node. Subroots are sorted by
    language in byte order, null first. A single leaf is its own subroot, a single subroot is the
    root, and an empty table has no root. Null and empty fields hash differently, and texts are
    never truncated. `band_levels` sets the block size and does not affect the result.
    """
    if fan_out < 2 or band_levels < 1 or fan_out**band_levels > _MAX_BLOCK_LEAVES:
        raise ValueError(f"a block must have 2 to {_MAX_BLOCK_LEAVES} leaves")
    extra_cols = [value.alias(name) for name, value in (carried or {}).items()]
    # The key is never null and preserves the sort order of the language.
    group_key = F.coalesce(
        F.concat(F.lit("+"), F.col("lang").cast("string")), F.lit("")
    )
    rows = docs.select(group_key, leaf_digest(fields), F.struct("doc_id", *extra_cols))
    leaves = _leaves(
        materialize(rows.toDF("shelf", "digest", "row")), ["row.doc_id", "digest"]
    )
    language_trees = _MerkleForest(leaves, fan_out, band_levels)

    subroots = language_trees.roots.selectExpr("'' AS shelf", "digest", "tree AS row")
    corpus_tree = _MerkleForest(_leaves(subroots, ["row"]), fan_out, band_levels)
    subroot_proofs = corpus_tree.proofs().select(F.col("row").alias("tree"), "proof")
    root = corpus_tree.roots.agg(F.first("digest")).first()[0]
    return language_trees.proofs(materialize(subroot_proofs)).select(
        "row.doc_id",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root).cast("string").alias("root"),
        "proof",
        *(F.col("row")[name].alias(name) for name in carried or ()),
    )


def verify_copy(
    copy: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a copy and its manifest against a trusted root, returning a `status` per `doc_id`.

    An id is `intact` if its rows in the copy exactly match the manifest, including duplicate
    counts. Otherwise it is `missing` from the copy, `unlisted` in the manifest, or `changed`. The
    manifest need not be trusted: an id with a proof that does not yield the root is `forged`.
    """
    is_valid_proof = compute_root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(
        root
    )
    expected_leaves = manifest.select(
        "doc_id", "leaf", is_valid_proof.alias("is_proven")
    )
    actual_leaves = copy.select("doc_id", leaf_digest(fields).alias("leaf"))
    leaf_counts = (
        expected_leaves.unionByName(actual_leaves, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(
            F.count("is_proven").alias("listed"),
            F.count_if(F.isnull("is_proven")).alias("present"),
            F.bool_and("is_proven").alias("is_proven"),
        )
    )
    status = (
        F.when(~F.bool_and("is_proven"), "forged")
        .when(F.bool_and(F.col("listed") == F.col("present")), "intact")
        .when(F.sum("present") == 0, "missing")
        .when(F.sum("listed") == 0, "unlisted")
        .otherwise("changed")
    )
    return leaf_counts.groupBy("doc_id").agg(status.alias("status"))


def _leaves(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Assign each `shelf` group a `tree` id and leaf count (`width`), and each row its `index`."""
    numbered = number_rows(rows, ["shelf", *sort_cols], "number")
    trees = numbered.groupBy("shelf").agg(
        F.min("number").alias("tree"), F.count("*").alias("width")
    )
    joined = lookup(numbered, materialize(trees), "shelf", "inner", spread_by="number")
    return joined.withColumn("index", F.col("number") - F.col("tree")).drop(
        "shelf", "number"
    )


class _MerkleForest:
    """Merkle trees over `_leaves`, hashed on construction. `roots` has each tree's `digest`."""

    def __init__(self, leaves: DataFrame, fan_out: int, levels: int):
        self._fan_out, self._levels = fan_out, levels
        self._bands: list[tuple[DataFrame, DataFrame]] = []
        band_cols = {
            "block": F.expr(f"index div {fan_out**levels}"),
            "level": F.lit(0).cast("long"),
        }
        sweep = partial(sweeps.forward, fan_out=fan_out, levels=levels)
        while not self._bands or not leaves.isEmpty():
            leaves = leaves.withColumns(band_cols)
            queue = _repartition_and_sort(
                leaves.select(*LABEL_COLUMNS, "width", "digest"), *LABEL_COLUMNS
            )
            nodes = materialize(
                queue.mapInArrow(sweep, from_arrow_schema(sweeps.NODE_SCHEMA))
            )
            self._bands.append((leaves, nodes))
            pending_nodes = nodes.where(
                (F.col("level") == levels) & (F.col("width") > 1)
            )
            leaves = pending_nodes.select("tree", "index", "width", "digest")
        roots = (
            nodes.where("width = 1").select("tree", "digest")
            for _, nodes in self._bands
        )
        self.roots = reduce(DataFrame.union, roots)

    def proofs(self, suffixes: DataFrame | None = None) -> DataFrame:
        """Return each leaf with its root (`top`) and `proof`, appending any suffix for its tree."""
        leaf_proofs = None
        for leaves, nodes in reversed(self._bands):
            roots = nodes.where("width = 1").select(
                *LABEL_COLUMNS, F.col("digest").alias("top")
            )
            if suffixes is None:
                empty_proof = F.array().cast(
                    "array<struct<before: string, after: string>>"
                )
                block_proofs = roots.withColumn("proof", empty_proof)
            else:
                block_proofs = roots.join(suffixes, "tree")
            if leaf_proofs is not None:
                # Leaf i of the band above is the root of block i in this band.
                band_cols = {
                    "block": F.col("index"),
                    "level": F.lit(self._levels).cast("long"),
                }
                block_proofs = block_proofs.unionByName(
                    leaf_proofs.withColumns(band_cols).select(*block_proofs.columns)
                )
            rows = leaves
            for extra_rows in (
                nodes.where("level > 0").select(*LABEL_COLUMNS, "children"),
                block_proofs,
            ):
                rows = rows.unionByName(extra_rows, allowMissingColumns=True)
            queue = _repartition_and_sort(
                rows, *map(F.desc, LABEL_COLUMNS), F.isnull("proof")
            )
            sweep = partial(sweeps.backward, fan_out=self._fan_out)
            leaf_proofs = queue.mapInArrow(sweep, rows.drop("children").schema)
        return leaf_proofs


def _repartition_and_sort(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions(*sort_cols)
