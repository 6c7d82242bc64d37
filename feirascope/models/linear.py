"""Linear and logistic regression, fitted with Spark ML and applied as a plain column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Regression coefficients keyed by feature column, with the intercept under `INTERCEPT`."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        family: str,
        ridge: float = 0.0,
        intercept: bool = True,
    ) -> Self:
        """Fit a model to the `label` column, using the `weight` column as sample weights if present.

        `train_df` is scanned several times, so materialize it first. Constant features are
        uninformative and get a coefficient of 0. If the input is empty, all coefficients are 0.
        """
        variation_checks = (f"min({feature}) < max({feature})" for feature in features)
        n_rows, *is_varying = train_df.selectExpr("count(*)", *variation_checks).first()
        varying_features = list(compress(features, is_varying))
        coefficients = dict.fromkeys([INTERCEPT, *features], 0.0)
        if n_rows == 0 or not (varying_features or intercept):
            return cls(coefficients)

        assembled_df = train_df.select(
            expr("double(label) AS label"),
            expr(
                "double(weight) AS weight"
                if "weight" in train_df.columns
                else "1D AS weight"
            ),
            array_to_vector(
                expr(f"CAST(array({', '.join(varying_features)}) AS ARRAY<DOUBLE>)")
            ).alias("features"),
        )
        model = GeneralizedLinearRegression(
            family=family, regParam=ridge, fitIntercept=intercept, weightCol="weight"
        ).fit(assembled_df)
        fitted_coefficients = zip(
            varying_features, model.coefficients.toArray().tolist(), strict=True
        )
        return cls(
            {**coefficients, INTERCEPT: model.intercept, **dict(fitted_coefficients)}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls({row.term: row.coefficient for row in table.collect()})

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one (`term`, `coefficient`) row each."""
        values_sql = ", ".join(
            f"('{term}', double('{value!r}'))"
            for term, value in self.coefficients.items()
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS model(term, coefficient)"
        ).coalesce(1)

    def margin(self) -> Column:
        """Return the linear predictor: the weighted sum of a row's features plus the intercept."""
        terms = (
            f"double('{value!r}') * {1 if term == INTERCEPT else term}"
            for term, value in self.coefficients.items()
        )
        return expr(" + ".join(terms))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.margin()))
