"""Quality rules with adaptive thresholds per language and source. No Python runs on executors.

Each signal is summarised per group by a mergeable quantile sketch. A document is an outlier if it
lies far beyond its group's quartiles (Tukey's fences). Unlike a fixed cutoff, this works for both
code and prose, and unlike a percentile cutoff, it drops nothing from a clean group.

No fence is hard-coded. When the quartiles are equal, as for a signal that is 0 in most documents,
the interquartile range (IQR) falls back to the value of one occurrence in a text of the group's
median length. A high quantile is not a safe fallback: it is contaminated as soon as a few percent
of the group's documents are low quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import let, row_key, text_or_empty, unique_column_name
from starloom.operators.lookup import lookup
from starloom.operators.rows import repartition_if_single_split
from starloom.sources.scratch import materialized, materialize

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Distance from a quartile to its fence, in interquartile ranges.
IQR_MULTIPLIER = 3.0
MIN_GROUP_ROWS = 30
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class Signal:
    """A quality metric defined as `count` / `per`. Each occurrence adds `step` to `count`."""

    name: str
    count: str
    per: str
    step: int = 1
    has_lower_fence: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text with no words."""
        return F.try_divide(self.count, self.per)

    def sketch(self) -> Column:
        """Aggregate a group into its `low` and `high` quartiles, `spread`, and median `per`."""
        quartiles = F.percentile_approx(self.value(), [0.25, 0.75], SKETCH_ACCURACY)
        q1, q3 = quartiles[0], quartiles[1]
        median_length = F.percentile_approx(self.per, 0.5, SKETCH_ACCURACY)
        iqr = F.when(q3 > q1, q3 - q1).otherwise(
            F.try_divide(F.lit(self.step), median_length)
        )
        stats = {"low": q1, "high": q3, "spread": iqr, "per": median_length}
        return F.struct(*(stat.alias(name) for name, stat in stats.items()))

    def is_outside(self, sketch: Column) -> Column:
        """Check whether the ratio is an outlier. Short texts vary more, so get wider fences."""
        length_factor = F.greatest(F.try_divide(sketch["per"], self.per), F.lit(1.0))
        margin = IQR_MULTIPLIER * sketch["spread"] * F.sqrt(length_factor)
        is_low = F.lit(self.has_lower_fence) & (self.value() < sketch["low"] - margin)
        return is_low | (self.value() > sketch["high"] + margin)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", has_lower_fence=True),
    Signal("symbol_rate", "n_symbols", "n_words"),
    Signal("dup_line_share", "n_dup_lines", "n_lines"),
    Signal("repeat_share", "n_repeat_words", "n_words", step=2 * REPEAT_WINDOW),
)


def evaluate_quality_rules(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `outlying` signal names and `kept` per row.

    Words are split on ASCII whitespace, and only lines containing a word are counted. A text fails
    the base rules if it has fewer than 10 words (including null and empty texts), or if over 20% of
    its words are in 5-word windows that repeat within it. Such texts are rejected and excluded from
    the fence calculation.

    A group with fewer than `min_group_rows` rows falls back to its parent group's fences: first the
    language, then the whole corpus. Null is treated as a regular language or source, and values
    exactly on a fence are kept. Duplicate rows are each counted and returned. Texts are never
    truncated.
    """
    return _apply_rules(docs, groups, signals, min_group_rows).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "outlying", "kept"
    )


def filter_by_quality_rules(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    min_group_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`."""
    key_col = unique_column_name(docs, "rejected")
    results = _apply_rules(docs, groups, signals, min_group_rows)
    rejected = (
        results.filter("NOT kept")
        .select(F.struct("key", "group").alias(key_col))
        .distinct()
    )
    join_key = F.struct(row_key().alias("key"), _group_key(groups).alias("group"))
    return docs.join(materialize(rejected), join_key == F.col(key_col), "left_anti")


@materialized
def _apply_rules(
    docs: DataFrame,
    groups: Sequence[str],
    signals: Sequence[Signal],
    min_group_rows: int,
) -> DataFrame:
    doc_stats = materialize(_counts(docs, groups))
    fences = materialize(
        _compute_outlier_fences(
            doc_stats.filter("NOT base_failed"), signals, min_group_rows
        )
    )
    outlier_signals = (
        F.when(s.is_outside(F.col("fences")[s.name]), s.name) for s in signals
    )
    return (
        lookup(doc_stats, fences, "group")
        .withColumn("outlying", F.array_compact(F.array(*outlier_signals)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outlying") == 0))
        .drop("fences")
    )


def _group_key(groups: Sequence[str]) -> Column:
    """Combine the grouping columns into an array key, in which nulls compare equal."""
    return F.array(*(F.col(name).cast("string") for name in groups)).cast(
        "array<string>"
    )


def _counts(docs: DataFrame, groups: Sequence[str]) -> DataFrame:
    texts = docs.select(row_key(), _group_key(groups), text_or_empty()).toDF(
        "key", "group", "text"
    )
    tokenized = repartition_if_single_split(texts).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
    }
    doc_stats = tokenized.select(
        "key", "group", *(counts[c].cast("long").alias(c) for c in COUNT_COLUMNS)
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return doc_stats.withColumn("base_failed", base_failed)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, short-circuiting if all window hashes differ."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gaps = F.transform(
            dup_starts, lambda start, i: start - F.get(dup_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def _compute_outlier_fences(
    doc_stats: DataFrame, signals: Sequence[Signal], min_group_rows: int
) -> DataFrame:
    """Compute `fences` per `group`, using the most specific rollup level that has enough rows."""
    sketches = (signal.sketch().alias(signal.name) for signal in signals)
    depths = F.sequence(F.lit(0), F.size("group"))
    level = F.explode(F.transform(depths, lambda depth: F.slice("group", 1, depth)))
    # Sketches are aggregated map-side, so even a large group shuffles only one sketch per task.
    level_fences = (
        doc_stats.withColumn("level", level)
        .groupBy("level")
        .agg(F.count("*").alias("rows"), F.struct(*sketches).alias("fences"))
        .filter((F.col("rows") >= min_group_rows) | (F.size("level") == 0))
    )
    group_levels = materialize(
        doc_stats.select("group").distinct().withColumn("level", level)
    )
    most_specific = F.max_by("fences", F.size("level")).alias("fences")
    return (
        lookup(group_levels, materialize(level_fences), "level", "inner")
        .groupBy("group")
        .agg(most_specific)
    )
