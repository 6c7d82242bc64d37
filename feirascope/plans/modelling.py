"""Jobs that fit demand, delivery, review, product category and geospatial models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from feirascope.holdout import DEFAULT_HOLDOUT, Holdout
from feirascope.models import (
    blend_weights,
    categories,
    demand,
    hubs,
    medians,
    satisfaction,
    smoothing,
    topics,
)
from feirascope.models.delivery import DeliveryModel, split_train_holdout
from feirascope.operators.customers import with_customer
from feirascope.operators.geography import zip_points
from feirascope.operators.sellers import SELLER_KEY
from feirascope.plans.forecasts import seller_series
from feirascope.plans.sales import labelled_items
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs
from feirascope.sources.scratch import materialize


def smoothed_demand_forecast(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast each seller's demand using exponential smoothing with a trend, for comparison with the blend.

    `alpha` and `beta` are the smoothing parameters that best fit the seller's history, and
    `squared_error` is the error of that fit.
    """
    series_df = seller_series(
        Marketplace.at(spark, data_dir), holdout.last_training_month
    )
    return smoothing.smoothed_forecast(series_df, holdout, SELLER_KEY)


def fit_blend_weights(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Fit blend weights to seller history and compare their error with that of the fixed weights.

    This shows how much retuning could improve the forecast. Returns no rows if no seller has more than
    a year of history.
    """
    return blend_weights.fit_blend_weights(
        seller_series(Marketplace.at(spark, data_dir), holdout.last_training_month)
    )


def demand_model_with_drivers(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Forecast holdout demand for each state and category using a single pooled model.

    These series are too sparse for the blend, which forecasts each one independently.
    """
    market = Marketplace.at(spark, data_dir)
    return demand.pooled_forecast(
        labelled_items(market), with_customer(market.orders, market.customers), holdout
    )


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Train and publish a late delivery classifier, and score the holdout orders.

    The model uses only features available at checkout, so high-risk orders can be flagged immediately.
    Use `DeliveryModel.load` to score again without retraining.
    """
    train_df, holdout_df = split_train_holdout(Marketplace.at(spark, data_dir), holdout)
    model = DeliveryModel.fit_lateness(train_df)
    model.save(Outputs(spark, output_dir), "lateness_model")
    return model.late_probability(holdout_df)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: Holdout = DEFAULT_HOLDOUT,
) -> DataFrame:
    """Train and publish a delivery time model, and score the holdout orders.

    The model uses only features available at checkout, so it can improve the promised delivery date.
    Use `DeliveryModel.load` to score again without retraining.
    """
    train_df, holdout_df = split_train_holdout(Marketplace.at(spark, data_dir), holdout)
    model = DeliveryModel.fit_duration(train_df)
    model.save(Outputs(spark, output_dir), "delivery_time_model")
    return model.predicted_days(holdout_df)


def low_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much late delivery and each day of delivery time increase the odds of a low review score.

    The two are correlated, so a joint fit is needed to separate the effect of lateness from delivery time.
    """
    market = Marketplace.at(spark, data_dir)
    return satisfaction.fit_low_score_regression(market.reviews, market.orders)


def review_text_low_score(
    spark: SparkSession, data_dir: str, holdout: Holdout = DEFAULT_HOLDOUT
) -> DataFrame:
    """Predict the probability of a low score for each review comment after the cutoff.

    Only the title and message are used, so the same model can triage text that has no score.
    """
    return satisfaction.predict_low_score_from_text(
        Marketplace.at(spark, data_dir).reviews, holdout
    )


def review_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from low-score review comments and compute each topic's monthly share.

    This identifies why customers are dissatisfied without requiring labelled examples.
    """
    return topics.complaint_topics(Marketplace.at(spark, data_dir).reviews)


def infer_product_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's category, and publish the products with missing categories imputed.

    Revenue in the 'unknown' category can then be attributed. A product's own label is never used in its
    prediction, so comparing actual and predicted categories estimates the accuracy of the imputation.
    """
    market = Marketplace.at(spark, data_dir)
    predictions_df = materialize(
        categories.predict_categories(market.products, market.items)
    )
    imputed_df = predictions_df.withColumn(
        categories.CATEGORY, coalesce(categories.CATEGORY, "predicted_category")
    )
    Outputs(spark, output_dir).table(
        "categorised_products", imputed_df.select(*market.products.columns)
    )
    return predictions_df.select(
        "product_id", categories.CATEGORY, "predicted_category"
    )


def zip_median_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each zip prefix's points, which is robust to outliers.

    Each median's total distance to its points is guaranteed to be within 0.1% of the minimum.
    """
    return medians.geometric_medians(
        zip_points(Marketplace.at(spark, data_dir).geolocation)
    )


def delivery_hubs(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Place regional hubs by order density and assign each zip prefix to a hub.

    The hubs are initial candidates for depot sites. Distances are Euclidean, measured in degrees.
    """
    market = Marketplace.at(spark, data_dir)
    return hubs.place_hubs(
        hubs.demand_sites(market.orders, market.customers, market.geolocation), count
    )
