"""Regression on high-cardinality categorical features, such as one effect per user."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookup import find_hot_keys, lookup
from starloom.sources.scratch import materialize

Factor = tuple[str, ...]


@dataclass(frozen=True)
class EffectsModel:
    """Additive model that predicts the global mean plus one category effect per factor.

    Effects are stored as DataFrames rather than a coefficient vector, so they stay distributed.
    Null and unseen categories have an effect of zero.
    """

    mean: float
    effects: Mapping[Factor, DataFrame]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        target: str,
        factors: Mapping[Factor, float],
        default: float,
    ) -> EffectsModel:
        """Fit the factors sequentially, each on the residuals of the previous ones.

        `factors` maps each factor to its ridge penalty: the row count at which a category's effect
        is shrunk by half. `default` is used as the mean when the input is empty.
        """
        factor_cols = list(dict.fromkeys(name for factor in factors for name in factor))
        stats_df = materialize(
            rows.groupBy(*factor_cols).agg(
                F.count(target).alias("n"), F.sum(target).alias("total")
            )
        )
        (mean,) = stats_df.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()
        model = cls(default if mean is None else mean, {})
        residual_sum = F.sum(F.col("total") - F.col("n") * F.col("prediction"))
        for factor, penalty in factors.items():
            by_category = model.predict(stats_df, spread_by=factor_cols).groupBy(
                *factor
            )
            effects_df = by_category.agg(
                (residual_sum / (F.sum("n") + penalty)).alias("effect")
            )
            model = cls(model.mean, {**model.effects, factor: materialize(effects_df)})
        return model

    def predict(self, rows: DataFrame, spread_by: str | list[str]) -> DataFrame:
        """Add a `prediction` column. See `lookup` for `spread_by`."""
        scored_df = rows.withColumn("prediction", F.lit(self.mean))
        updated_prediction = F.col("prediction") + F.coalesce("effect", F.lit(0.0))
        for factor, effects_df in self.effects.items():
            hot_keys = find_hot_keys(rows, factor, effects_df)
            scored_df = lookup(
                scored_df, effects_df, factor, spread_by=spread_by, hot=hot_keys
            )
            scored_df = scored_df.withColumn("prediction", updated_prediction).drop(
                "effect"
            )
        return scored_df
