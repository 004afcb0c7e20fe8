"""Additive models with one learned effect per level of each categorical factor.

Effects are computed by aggregation and stored as DataFrames, so a factor can be an id with
billions of distinct values, too many for a coefficient vector.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
)

from tallyhall.operators.lookups import KeySkew, lookup
from tallyhall.sources.scratch import materialize

_SCORE = "_score"
_EFFECT = "_effect"


@dataclass(frozen=True)
class Family:
    """A GLM-style family that relates the outcome to the score (the linear predictor)."""

    base_score: Callable[[Column], Column]
    prediction: Callable[[Column], Column]
    residual: Callable[[Column, Column], Column]
    weight: Callable[[Column], Column]


def _logistic(score: Column) -> Column:
    return 1 / (1 + exp(-score))


# Positive amounts, modelled on a log scale. Residuals are clipped so that outliers such as data
# entry errors cannot dominate.
AMOUNT = Family(
    base_score=lambda amount: coalesce(avg(log(amount)), lit(0.0)),
    prediction=exp,
    residual=lambda amount, score: greatest(
        least(log(amount) - score, lit(1)), lit(-1)
    ),
    weight=lambda score: lit(1.0),
)

# Binary outcomes, modelled as log odds.
CHANCE = Family(
    base_score=lambda label: log((count_if(label) + 1) / (count_if(~label) + 1)),
    prediction=_logistic,
    residual=lambda label, score: label.cast("double") - _logistic(score),
    weight=lambda score: _logistic(score) * _logistic(-score),
)


@dataclass(frozen=True)
class AdditiveModel:
    """A model consisting of an intercept (``base_score``) and one effect table per factor."""

    family: Family
    base_score: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        label_col: str,
        factors: Sequence[str],
        family: Family,
        shrinkage: float,
        skew: KeySkew | None = None,
    ) -> AdditiveModel:
        """Fit the factors sequentially, each with one Newton step on the current residuals.

        List low-cardinality factors before ids. ``shrinkage`` regularises the effects of rare
        levels towards zero. Null is treated as its own level. Intermediate scores are
        materialized so that each factor is joined only once. Pass ``skew`` to reuse existing
        hot-key statistics for the factors.
        """
        train_df = materialize(rows.select(label_col, *factors))
        skew = skew or KeySkew(train_df, *factors)
        label, score = col(label_col), col(_SCORE)
        (base_score,) = train_df.agg(family.base_score(label)).first()
        newton_step = F.sum(family.residual(label, score)) / (
            F.sum(family.weight(score)) + shrinkage
        )
        scored_df = train_df.withColumn(_SCORE, lit(base_score))
        effects = {}
        for factor in factors:
            effects[factor] = materialize(
                scored_df.groupBy(factor).agg(newton_step.alias(_EFFECT))
            )
            if len(effects) < len(factors):
                scored_df = _add_effect(scored_df, factor, effects[factor], skew)
                scored_df = materialize(scored_df.drop(factor))
        return cls(family, base_score, effects)

    def predict(
        self, rows: DataFrame, output_col: str, skew: KeySkew | None = None
    ) -> DataFrame:
        """Add a prediction column. Factor levels not seen in training have an effect of zero."""
        skew = skew or KeySkew(rows, *self.effects)
        scored_df = rows.withColumn(_SCORE, lit(self.base_score))
        for factor, effect_df in self.effects.items():
            scored_df = _add_effect(scored_df, factor, effect_df, skew)
        return scored_df.withColumn(
            output_col, self.family.prediction(col(_SCORE))
        ).drop(_SCORE)


def _add_effect(
    scored_df: DataFrame, factor: str, effect_df: DataFrame, skew: KeySkew
) -> DataFrame:
    joined_df = lookup(
        scored_df, effect_df, factor, "left", nulls_match=True, skew_from=skew
    )
    return joined_df.withColumn(_SCORE, col(_SCORE) + coalesce(_EFFECT, lit(0.0))).drop(
        _EFFECT
    )
