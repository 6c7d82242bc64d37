"""Nearest-neighbor and radius search from customers to sellers without a cross join.

Seller locations are indexed in a hierarchical grid. Each customer location searches only the cells that
could contain its nearest seller or one within the radius, so its cost does not grow with the area covered.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    shiftleft,
    struct,
    when,
)

from feirascope.functions.geo import EARTH_RADIUS_KM, haversine_km
from feirascope.operators.geography import ZIP_PREFIX_COL, zip_locations
from feirascope.sources.scratch import materialize

# Cell side lengths in degrees. The first covers the globe, and each evenly divides the previous one.
_GRID_CELL_SIZES = (512, 16, 2, 0.25)


def seller_reach(
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    radius_km: float = 50,
) -> DataFrame:
    """Compute `nearest_seller_km` and `nearby_sellers` per customer zip prefix with orders; null if not geocoded."""
    locations = materialize(zip_locations(geolocation))
    customer_zips = customers.select(
        "customer_id", col(f"customer_{ZIP_PREFIX_COL}").alias(ZIP_PREFIX_COL)
    ).dropna()
    orders_per_customer = orders.groupBy("customer_id").count()
    orders_per_zip = (
        orders_per_customer.join(customer_zips, "customer_id")
        .groupBy(ZIP_PREFIX_COL)
        .agg(F.sum("count").alias("orders"))
    )
    customer_locations = materialize(
        orders_per_zip.join(locations, ZIP_PREFIX_COL, "left")
    )
    seller_locations = materialize(
        sellers.groupBy(col(f"seller_{ZIP_PREFIX_COL}").alias(ZIP_PREFIX_COL))
        .agg(count("*").alias("sellers"))
        .join(locations, ZIP_PREFIX_COL)
        .select("sellers", struct("lat", "lng").alias("site"))
    )

    distance_km = haversine_km("lat", "lng", "site.lat", "site.lng")
    candidates = customer_locations.dropna(subset="lat").select(
        ZIP_PREFIX_COL, "lat", "lng", _grid_cell_id("lat", "lng", _GRID_CELL_SIZES[0])
    )
    for parent_size, child_size in pairwise(_GRID_CELL_SIZES):
        # Pick one representative location per cell; all others in the cell are within one diagonal of it.
        cells = seller_locations.groupBy(
            _grid_cell_id("site.lat", "site.lng", parent_size),
            _grid_cell_id("site.lat", "site.lng", child_size).alias("finer"),
        ).agg(F.min("site").alias("site"))
        diagonal_km = math.sqrt(2) * math.radians(child_size) * EARTH_RADIUS_KM
        candidates = (
            candidates.join(cells, "square")
            .withColumn(
                "wanted_km",
                greatest(
                    F.min(distance_km).over(Window.partitionBy(ZIP_PREFIX_COL)),
                    lit(radius_km),
                ),
            )
            .filter(distance_km - diagonal_km <= col("wanted_km"))
            .select(ZIP_PREFIX_COL, "lat", "lng", col("finer").alias("square"))
        )
    proximity_stats = (
        candidates.join(
            seller_locations.select(
                "*", _grid_cell_id("site.lat", "site.lng", _GRID_CELL_SIZES[-1])
            ),
            "square",
        )
        .groupBy(ZIP_PREFIX_COL)
        .agg(
            F.min(distance_km).alias("nearest_seller_km"),
            F.sum(when(distance_km <= radius_km, col("sellers"))).alias("nearby"),
        )
    )
    return customer_locations.join(proximity_stats, ZIP_PREFIX_COL, "left").selectExpr(
        ZIP_PREFIX_COL,
        "orders",
        "nearest_seller_km",
        "IF(lat IS NULL, NULL, coalesce(nearby, 0)) AS nearby_sellers",
    )


def _grid_cell_id(lat: str, lng: str, cell_size: float) -> Column:
    row_index = floor((col(lat) + 90) / cell_size)
    col_index = floor((col(lng) + 180) / cell_size)
    return (shiftleft(row_index, 32) + col_index).alias("square")
