"""Find collocations, phrases whose words strongly co-occur, using a word-level suffix tree.

The tree is truncated at the maximum phrase length and partitioned vertically (Mansour et al., "ERA:
efficient serial and parallel suffix tree construction for very long strings", 2011). The first pass
counts the suffixes under each prefix. Prefixes that exceed the memory budget are extended by one
word, and the rest are bin-packed into groups that fit the budget. The second pass routes each
suffix to its prefix's group. Each group then builds its subtrees independently, and a phrase's
count is the sum of the leaf counts below its node.

Prefixes are counted in a bounded number of hash slots, so the partition plan fits in task memory
regardless of vocabulary size. Hashes are only used for routing; the trees store the actual words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import subtrees
from starloom.llm.corpus import utf8_bytes
from starloom.operators.lookup import find_hot_keys, lookup
from starloom.operators.measures import truncated_ratio
from starloom.operators.rows import first_per_key, repartition_if_single_split
from starloom.sources.scratch import materialized

MAX_WORDS = 3
MIN_COUNT = 10
# Drop a phrase if a longer one accounts for at least this percentage of its occurrences.
SUBSUMPTION_PERCENT = 50
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Maximum number of suffixes in a task's in-memory subtrees; each takes about 200 bytes.
SUFFIX_BUDGET = 1 << 20
# Bounds on the hash slots per prefix length. The broadcast plan takes four bytes per slot.
MIN_SLOTS, MAX_SLOTS = 1 << 12, 1 << 22
_RANKING_FAN_IN = 8


def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    top: int = TOP_PHRASES,
    budget: int = SUFFIX_BUDGET,
) -> DataFrame:
    """Return the `top` phrases per language.

    See `count_phrases` for input handling and `rank_phrases` for the output columns.
    """
    return rank_phrases(count_phrases(docs, max_words, min_count, budget), top)


@materialized
def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    budget: int = SUFFIX_BUDGET,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per language.

    Returns `lang`, `phrase`, `n_words` and `count`. The empty phrase is always included and holds
    the language's total word count.

    A-Z is lowercased, text is split into segments on `.,;:!?` and line breaks, and segments are
    split into words on spaces and tabs. All occurrences within a segment are counted, including
    overlapping ones. A null language becomes `und`, null and blank texts are ignored, rows are not
    deduplicated, and texts are never truncated.

    `budget` does not affect the result. Increase it if the corpus exceeds `MAX_SLOTS * budget / 2`
    words: at that size every slot is over budget and split across several groups, which prevents
    them from pruning rare phrases.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("a phrase needs at least one word and one occurrence")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), utf8_bytes().alias("bytes"))
    plan = partition_prefixes(texts, max_words, budget)
    # Broadcast a plain dict: unlike closures, broadcasts do not serialize class definitions.
    broadcast_plan = docs.sparkSession.sparkContext.broadcast(vars(plan))
    suffix_batches = repartition_if_single_split(texts).mapInArrow(
        partial(subtrees.deal_suffixes, partitioning=broadcast_plan),
        "group int, lang binary, suffixes binary, counts binary",
    )
    # Counts for longer prefixes also include suffixes shorter than the prefix, so their groups are
    # rarely full. Each task therefore processes one group per prefix length.
    partitioned = suffix_batches.repartitionById(-(-plan.count // max_words), "group")
    partial_counts = partitioned.sortWithinPartitions("group").mapInArrow(
        partial(
            subtrees.count_phrases, partitioning=broadcast_plan, min_count=min_count
        ),
        "lang binary, phrase binary, n_words int, count long",
    )
    string_casts = {name: F.col(name).cast("string") for name in ("lang", "phrase")}
    return (
        partial_counts.withColumns(string_casts)
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("n_words") == 0))
    )


def partition_prefixes(
    texts: DataFrame, depth: int, budget: int
) -> subtrees.Partitioning:
    """Count suffixes per prefix in `texts` (`lang`, `bytes`) and group prefixes to fit `budget`."""
    total_bytes = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    # Each word takes at least two bytes, so the average slot holds at most 1/8 of the budget.
    n_slots = min(max(4 * total_bytes // budget, MIN_SLOTS), MAX_SLOTS)
    partial_weights = repartition_if_single_split(texts).mapInArrow(
        partial(subtrees.weigh_prefixes, depth=depth, slots=n_slots),
        "slot long, weight long",
    )
    totals = (
        partial_weights.groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(depth * n_slots, np.int64)
    weights[totals["slot"].to_numpy()] = totals["weight"].to_numpy()
    return subtrees.Partitioning.within(budget, weights.reshape(depth, n_slots))


def rank_phrases(counts: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """Score the output of `count_phrases` and keep the `top` phrases per language.

    Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`, where `a` is the phrase count,
    `l` and `r` are the counts of its left and right parts, and `n` is the language's word count.

    The score is `a * a / (l * r)` in millionths, computed exactly and rounded down. The split with
    the lowest score is used, or the earliest one on a tie. A phrase is dropped if a longer one
    accounts for at least half of its occurrences. Ranking ties are broken by descending frequency,
    then by the byte order of the phrase.
    """
    phrases = counts.filter("n_words > 1").withColumnRenamed("count", "a")
    splits = phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    splits = splits.withColumns(
        {
            "left": F.expr("substring_index(phrase, ' ', cut)"),
            "right": F.expr("substring_index(phrase, ' ', cut - n_words)"),
        }
    )
    joined = splits
    for side, name in (("left", "l"), ("right", "r")):
        parts = counts.select(
            "lang", F.col("phrase").alias(side), F.col("count").alias(name)
        )
        hot_keys = find_hot_keys(splits, ["lang", side], parts)
        joined = lookup(
            joined, parts, ["lang", side], "inner", spread_by="phrase", hot=hot_keys
        )
    a, left, right = (F.col(name).cast("decimal(38,0)") for name in "alr")
    scored = joined.withColumn(
        "score", truncated_ratio(a * a * SCORE_SCALE, left * right)
    )
    min_scores = first_per_key(
        scored.drop("left", "right"), ["lang", "phrase"], "score", "cut"
    )

    # A phrase's most frequent one-word extension is at least as frequent as any longer extension.
    extension_counts = (
        splits.select("lang", F.explode(F.array("left", "right")).alias("phrase"), "a")
        .filter(F.col("phrase").contains(" "))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = F.ifnull(
        100 * F.col("longer") < SUBSUMPTION_PERCENT * F.col("a"), F.lit(True)
    )
    candidates = min_scores.join(extension_counts, ["lang", "phrase"], "left").filter(
        not_subsumed
    )
    ranked = _top_n_per_language(
        candidates, top, F.desc("score"), F.desc("a"), F.col("phrase")
    )
    word_totals = counts.filter("n_words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(word_totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _top_n_per_language(phrases: DataFrame, top: int, *order_by: Column) -> DataFrame:
    """Select the `top` rows per language by ranking within progressively fewer hash buckets.

    Multiple rounds are needed because Spark only pushes small rank limits down to map tasks.
    """
    n_buckets = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        phrases = phrases.withColumn(
            "rank", F.row_number().over(window.orderBy(*order_by))
        )
        phrases = phrases.filter(F.col("rank") <= top)
        if n_buckets == 1:
            return phrases
        n_buckets = -(-n_buckets // _RANKING_FAN_IN)
