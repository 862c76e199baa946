"""An additive model for high-cardinality categorical factors, fitted with aggregations and joins.

The number of practitioners and laboratories grows with the data, so coefficients are stored in
distributed tables rather than in a vector that must fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from carefold.sources.scratch import materialize


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    factors: Sequence[str],
    intercept: str,
    effect: str,
) -> DataFrame:
    """Fit on `train_df` and add a `score` to `scoring_df`: the intercept plus each factor's effect.

    Factors are fitted sequentially, each on the residuals of the previous ones. `intercept` and
    `effect` are SQL aggregates over training rows; `effect` can reference the current `score`.
    Null is treated as its own level, and levels unseen in training have zero effect.
    """
    base_score = lit(float(train_df.selectExpr(intercept).first()[0] or 0))
    train_df = train_df.withColumn("score", base_score)
    scoring_df = scoring_df.withColumn("score", base_score)
    for factor in factors:
        rows_by_level = train_df.groupBy(col(factor).alias("_level"))
        effects = materialize(rows_by_level.agg(expr(effect).alias("_effect")))
        train_df = _add_factor_effect(train_df, factor, effects)
        scoring_df = _add_factor_effect(scoring_df, factor, effects)
    return scoring_df


def _add_factor_effect(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    return (
        df.join(effects, expr(f"{factor} <=> _level"), "left")
        .withColumn("score", expr("score + coalesce(_effect, 0)"))
        .drop("_level", "_effect")
    )
