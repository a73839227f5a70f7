"""Linear predictors, and a regression with group effects such as seller, product or location."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join
from parcelstar.sources.tables import TableProvider, literal_table
from parcelstar.sources.warehouse import Load

# A small ridge penalty keeps the weights well-defined when terms are constant or collinear.
RIDGE_PENALTY = 1e-4

_INTERCEPT_TERM = "1"


@dataclass(frozen=True)
class LinearScore:
    """A weighted sum of terms given as SQL expressions. Null terms are treated as 0."""

    weights: Mapping[str, float]

    @classmethod
    def least_squares(
        cls, df: DataFrame, terms: Sequence[str], target: Column
    ) -> "LinearScore":
        """Fit a linear regression to ``target``. The score is 0 if the input is empty."""
        if df.isEmpty():
            return cls({_INTERCEPT_TERM: 0.0})
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(
            _build_design_matrix(df, terms, target)
        )
        return cls(
            {
                _INTERCEPT_TERM: model.intercept,
                **dict(zip(terms, model.coefficients.toArray())),
            }
        )

    @classmethod
    def log_odds(
        cls, df: DataFrame, terms: Sequence[str], label: Column
    ) -> "LinearScore":
        """Fit a logistic regression to a boolean label, or use smoothed log odds if a class is missing."""
        positives, negatives = df.agg(F.count_if(label), F.count_if(~label)).first()
        if not positives or not negatives:
            return cls({_INTERCEPT_TERM: math.log((positives + 1) / (negatives + 1))})
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(
            _build_design_matrix(df, terms, label)
        )
        return cls(
            {
                _INTERCEPT_TERM: model.intercept,
                **dict(zip(terms, model.coefficients.toArray())),
            }
        )

    @classmethod
    def read(cls, tables: TableProvider, name: str) -> "LinearScore":
        return cls(dict(sorted(tables[name].collect())))

    def save(self, load: Load, name: str) -> None:
        spark = load.warehouse.spark
        weights_df = literal_table(
            spark, self.weights.items(), "term string, weight double"
        )
        load.replace(name, weights_df.coalesce(1))

    def value(self) -> Column:
        weighted_terms = (
            f"{float(w)!r}D * {_feature_sql(term)}" for term, w in self.weights.items()
        )
        return F.expr(" + ".join(weighted_terms))


@dataclass(frozen=True)
class EffectsRegression:
    """A multiplicative (log-linear) model of a non-negative ``target``.

    ``log1p(target)`` is a linear score of ``terms`` plus one effect per ``groups`` column. Each effect
    is its group's mean residual, shrunk towards zero by the pseudo-count given in ``groups``. Unseen
    categories have zero effect. No rows are dropped, but residuals are clipped to ``max_residual``
    in magnitude on the log scale, so an outlier such as a mistyped year cannot skew an effect.
    """

    name: str
    target: str
    terms: Sequence[str]
    groups: Mapping[str, float]
    max_residual: float = 2.0

    def train(self, load: Load, df: DataFrame) -> None:
        """Fit the model and write its tables to ``load``. The target must be non-null in every row."""
        log_target = F.log1p(self.target)
        score = LinearScore.least_squares(df, self.terms, log_target)
        score.save(load, f"{self.name}_weights")
        df = df.select(*self.groups, (log_target - score.value()).alias("residual"))
        limit = F.lit(self.max_residual)
        clipped_residual = F.greatest(F.least("residual", limit), -limit)
        for group_col, shrinkage in self.groups.items():
            effect = (F.sum(clipped_residual) / (F.count("*") + shrinkage)).alias(
                "effect"
            )
            load.replace(
                f"{self.name}_by_{group_col}", df.groupBy(group_col).agg(effect)
            )
            df = self._shifted(load, df, group_col, "residual", -1)

    def predict(
        self, tables: TableProvider, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add predictions as ``output_col``, using the model stored in ``tables``."""
        df = df.withColumn(
            output_col, LinearScore.read(tables, f"{self.name}_weights").value()
        )
        for group_col in self.groups:
            df = self._shifted(tables, df, group_col, output_col, 1)
        return df.withColumn(output_col, F.greatest(F.expm1(output_col), F.lit(0.0)))

    def _shifted(
        self,
        tables: TableProvider,
        df: DataFrame,
        group_col: str,
        value_col: str,
        sign: int,
    ) -> DataFrame:
        joined_df = lookup_join(df, tables[f"{self.name}_by_{group_col}"], group_col)
        adjusted_value = F.col(value_col) + sign * F.zeroifnull("effect")
        return joined_df.withColumn(value_col, adjusted_value).drop("effect")


def compute_mae_with_baseline(
    predictions_df: DataFrame,
    train_df: DataFrame,
    actual_col: str,
    prediction_col: str,
    *extra_metrics: Column,
) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a training-median baseline."""
    median = train_df.agg(
        F.percentile_approx(F.col(actual_col).cast("double"), 0.5)
    ).first()[0]
    return predictions_df.agg(
        F.count(actual_col).alias("rows_evaluated"),
        F.avg(F.abs(F.col(actual_col) - F.col(prediction_col))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col(actual_col) - F.lit(median).cast("double"))).alias(
            "error_of_median"
        ),
        *extra_metrics,
    )


def _feature_sql(term: str) -> str:
    return f"coalesce(double({term}), 0D)"


def _build_design_matrix(
    df: DataFrame, terms: Sequence[str], target: Column
) -> DataFrame:
    features = array_to_vector(F.expr(f"array({', '.join(map(_feature_sql, terms))})"))
    return df.select(features.alias("features"), target.cast("double").alias("label"))
