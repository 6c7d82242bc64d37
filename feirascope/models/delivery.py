"""Predict delivery duration and the probability of late delivery at checkout.

Both models use only features available at checkout: the promised delivery time, distance, order size,
and target encodings of the sellers, destination state and month of the year.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from feirascope.functions.dates import elapsed_days
from feirascope.functions.geo import haversine_km
from feirascope.functions.measures import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    delivery_days,
    is_late,
)
from feirascope.holdout import Holdout
from feirascope.models.linear import LinearModel
from feirascope.operators.geography import densest_cell_locations, with_coordinates
from feirascope.operators.reshaping import union_by_name
from feirascope.session import run_concurrently
from feirascope.sources.marketplace import Marketplace
from feirascope.sources.outputs import Outputs
from feirascope.sources.scratch import materialize

# Maps each target encoding to its grouping key and the historical duration it averages.
TARGET_ENCODINGS = {
    "seller_record": ("seller_id", "log_handling"),
    "state_record": ("customer_state", "log_transit"),
    "season_record": ("month_of_year", "log_transit"),
}
# Pseudo-count of average shipments that smooths each encoding towards the global mean.
_PRIOR_SHIPMENTS = 3

# Order-level features, as SQL aggregates over the order's shipments.
FEATURES = {
    "log_promised_days": "log1p(greatest(max(promised_days), 0))",
    "no_promise": "int(max(promised_days) IS NULL)",
    "thousand_km": "coalesce(avg(km) / 1000, 0)",
    "log_km": "coalesce(log1p(avg(km) / 300), 0)",
    "no_distance": "int(max(km) IS NULL)",
    "share_from_own_state": "avg(int(seller_state <=> customer_state))",
    "log_sellers": "log1p(count(seller_id))",
    "log_kg": "log1p(greatest(sum(grams), 0) / 1000)",
    "log_freight": "log1p(greatest(avg(freight), 0))",
    "slowest_seller": "max(seller_record)",
    "mean_seller": "avg(seller_record)",
    "state": "avg(state_record)",
    "season": "avg(season_record)",
}
_RIDGE_PENALTY = 1e-4
# Cap predictions to prevent unbounded extrapolation on out-of-distribution orders.
_MAX_DELIVERY_DAYS = 3650


def split_train_holdout(
    market: Marketplace, holdout: Holdout
) -> tuple[DataFrame, DataFrame]:
    """Split shipments into a training set (delivered by the cutoff) and a holdout set (ordered in the holdout)."""
    start, end = (
        f"TIMESTAMP_NTZ '{holdout.month(n)}'" for n in (1, holdout.horizon + 1)
    )
    is_train = f"{PURCHASED_AT} < {start}"
    orders = market.orders.filter(
        f"{is_train} AND {DELIVERED} < {start} OR NOT {is_train} AND {PURCHASED_AT} < {end}"
    )
    shipments = materialize(build_shipments(market, orders))
    return shipments.filter(is_train), shipments.filter(f"NOT {is_train}")


def build_shipments(market: Marketplace, orders: DataFrame) -> DataFrame:
    """Build the model input for `orders`, with one row per order and seller.

    Orders with missing items, customer or location are kept, with nulls in those columns.
    """

    def log_days(start_col: str, end_col: str) -> Column:
        days = elapsed_days(start_col, end_col)
        return when(days >= 0, log1p(days))

    order_durations = orders.select(
        "order_id",
        "customer_id",
        PURCHASED_AT,
        expr(f"month({PURCHASED_AT}) AS month_of_year"),
        elapsed_days(PURCHASED_AT, ESTIMATED_DELIVERY_AT).alias("promised_days"),
        log_days(PURCHASED_AT, SHIPPED_AT).alias("log_handling"),
        log_days(SHIPPED_AT, DELIVERED).alias("log_transit"),
        delivery_days().alias("delivery_days"),
        is_late().alias("is_late"),
    )
    locations = materialize(densest_cell_locations(market.geolocation))
    shipment_stats = (
        market.items.join(market.products, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum("product_weight_g").alias("grams"),
            avg(col("freight_value").cast("double")).alias("freight"),
        )
        .join(
            with_coordinates(market.sellers, "seller", locations), "seller_id", "left"
        )
    )
    enriched_orders = order_durations.join(
        with_coordinates(market.customers, "customer", locations), "customer_id", "left"
    )
    # Use an inner join plus an anti join, since Spark cannot split a skewed key on the right side of a left join.
    orders_without_items = enriched_orders.join(
        market.items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        union_by_name(
            [enriched_orders.join(shipment_stats, "order_id"), orders_without_items]
        )
        .withColumn(
            "km",
            haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .drop("customer_id", "seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )


@dataclass(frozen=True)
class DeliveryModel:
    """A regression on `FEATURES`, together with its target encoding statistics (`records`).

    The statistics are stored as DataFrames because they include one row per seller.
    """

    regression: LinearModel
    records: Mapping[str, DataFrame]

    @classmethod
    def fit_lateness(cls, train_df: DataFrame) -> Self:
        return cls._fit(train_df, "IF(no_promise = 1, NULL, int(is_late))", "binomial")

    @classmethod
    def fit_duration(cls, train_df: DataFrame) -> Self:
        # Fitting the mean in log space estimates the median, which minimizes absolute error.
        return cls._fit(
            train_df, "IF(delivery_days < 0, NULL, log1p(delivery_days))", "gaussian"
        )

    @classmethod
    def load(cls, outputs: Outputs, name: str) -> Self:
        path = outputs.path(name)
        read_parquet = outputs.spark.read.parquet
        encodings = {
            encoding: read_parquet(f"{path}/{encoding}")
            for encoding in TARGET_ENCODINGS
        }
        return cls(
            LinearModel.from_table(read_parquet(f"{path}/coefficients")), encodings
        )

    def save(self, outputs: Outputs, name: str) -> None:
        tables = {
            **self.records,
            "coefficients": self.regression.as_table(outputs.spark),
        }

        def write_tables(path: str) -> None:
            writes = (
                partial(df.write.parquet, f"{path}/{table_name}")
                for table_name, df in tables.items()
            )
            run_concurrently(outputs.spark, *writes)

        outputs.publish(name, write_tables)

    def late_probability(self, shipments: DataFrame) -> DataFrame:
        """Predict late-delivery probability with a `fit_lateness` model. Orders with no promised date get 0."""
        probability = self.regression.probability() * expr("1 - no_promise")
        return _build_features(shipments, self.records).select(
            "order_id", probability.alias("late_probability"), "is_late"
        )

    def predicted_days(self, shipments: DataFrame) -> DataFrame:
        """Predict delivery time in days with a `fit_duration` model."""
        days = least(
            greatest(expm1(self.regression.margin()), lit(0)), lit(_MAX_DELIVERY_DAYS)
        )
        return _build_features(shipments, self.records).select(
            "order_id", days.alias("predicted_days"), "delivery_days"
        )

    @classmethod
    def _fit(cls, train_df: DataFrame, label_expr: str, family: str) -> Self:
        durations = sorted({duration for _, duration in TARGET_ENCODINGS.values()})
        means = train_df.selectExpr(
            *(f"coalesce(avg({duration}), 0)" for duration in durations)
        ).first()
        centered = train_df.withColumns(
            {
                name: col(name) - mean
                for name, mean in zip(durations, means, strict=True)
            }
        )
        encoding_stats = (
            centered.groupBy(key).agg(
                count(duration).alias("parcels"), F.sum(duration).alias("excess")
            )
            for key, duration in TARGET_ENCODINGS.values()
        )
        materialized = run_concurrently(
            train_df.sparkSession, *(partial(materialize, df) for df in encoding_stats)
        )
        encodings = dict(zip(TARGET_ENCODINGS, materialized, strict=True))
        examples = _build_features(centered, encodings, leave_own_out=True).selectExpr(
            *FEATURES, f"{label_expr} AS label"
        )
        examples = materialize(examples.filter("label IS NOT NULL"))
        return cls(
            LinearModel.fit(examples, list(FEATURES), family, _RIDGE_PENALTY), encodings
        )


def _build_features(
    shipments: DataFrame,
    encodings: Mapping[str, DataFrame],
    leave_own_out: bool = False,
) -> DataFrame:
    """Compute `FEATURES` and the target columns for each order.

    For training, `leave_own_out` excludes each shipment from its own target encodings. Otherwise
    target leakage would make the regression overfit to the encodings of low-volume sellers.
    """
    for name, (key, duration) in TARGET_ENCODINGS.items():
        excluded = duration if leave_own_out else "NULL"
        smoothed = f"(excess - coalesce({excluded}, 0)) / (parcels - int({excluded} IS NOT NULL) + {_PRIOR_SHIPMENTS})"
        shipments = shipments.join(encodings[name], key, "left").selectExpr(
            "* EXCEPT (parcels, excess)", f"coalesce({smoothed}, 0) AS {name}"
        )
    return shipments.groupBy("order_id").agg(
        F.max("delivery_days").alias("delivery_days"),
        F.max("is_late").alias("is_late"),
        *(expr(f"{aggregate} AS {name}") for name, aggregate in FEATURES.items()),
    )
