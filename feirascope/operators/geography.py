"""Zip prefix coordinates and the shipping distances between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, floor

from feirascope.functions.geo import haversine_km
from feirascope.functions.measures import is_late
from feirascope.functions.numbers import safe_divide, total
from feirascope.sources.scratch import materialize

ZIP_PREFIX_COL = "zip_code_prefix"

# This predicate also rejects null and NaN (Spark orders NaN above every number).
_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"


def _strip_column_prefix(geolocation: DataFrame) -> DataFrame:
    return geolocation.selectExpr(
        *(
            f"geolocation_{name} AS {name}"
            for name in (ZIP_PREFIX_COL, "lat", "lng", "city", "state")
        )
    )


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Return the distinct valid `lat` and `lng` pairs for each zip prefix."""
    return (
        _strip_column_prefix(geolocation)
        .filter(_VALID_COORDINATES)
        .select(ZIP_PREFIX_COL, "lat", "lng")
        .distinct()
    )


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the centroid of each zip prefix, omitting prefixes with no valid points."""
    return (
        zip_points(geolocation)
        .groupBy(ZIP_PREFIX_COL)
        .agg(avg("lat").alias("lat"), avg("lng").alias("lng"))
    )


def densest_cell_locations(geolocation: DataFrame) -> DataFrame:
    """Like `zip_locations`, but use only the densest one-degree grid cell to exclude outliers."""
    grid_cells = zip_points(geolocation).groupBy(
        ZIP_PREFIX_COL, floor("lat"), floor("lng")
    )
    return (
        grid_cells.agg(
            expr(
                "struct(count(*) AS points, avg(lat) AS lat, avg(lng) AS lng) AS square"
            )
        )
        .groupBy(ZIP_PREFIX_COL)
        .agg(F.max("square").alias("square"))
        .select(ZIP_PREFIX_COL, "square.lat", "square.lng")
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return one row per zip prefix with its centroid and most frequent city and state.

    Duplicate rows count once, and ties are broken alphabetically. Points, cities and states are
    counted in a single shuffle whose keys spread a skewed prefix across partitions.
    """
    deduplicated = (
        _strip_column_prefix(geolocation)
        .groupBy(ZIP_PREFIX_COL, "lat", "lng", "city", "state")
        .agg(count("*").alias("copies"))
    )
    frequencies = deduplicated.groupingSets(
        [
            [ZIP_PREFIX_COL, "lat", "lng"],
            [ZIP_PREFIX_COL, "city"],
            [ZIP_PREFIX_COL, "state"],
        ],
        ZIP_PREFIX_COL,
        "lat",
        "lng",
        "city",
        "state",
    ).agg(
        count("*").alias("votes"),
        expr("IF(grouping(state) = 0, sum(copies), 0) AS copies"),
    )
    return frequencies.groupBy(ZIP_PREFIX_COL).agg(
        F.sum("copies").alias("raw_rows"),
        expr(f"count_if({_VALID_COORDINATES}) AS points"),
        *(
            expr(f"avg({axis}) FILTER (WHERE {_VALID_COORDINATES}) AS {axis}")
            for axis in ("lat", "lng")
        ),
        *(
            expr(
                f"min_by({name}, struct(-votes, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
            )
            for name in ("city", "state")
        ),
    )


def with_coordinates(df: DataFrame, role: str, locations: DataFrame) -> DataFrame:
    """Left join `<role>_lat` and `<role>_lng` onto customers or sellers, as specified by `role`."""
    prefixed_locations = locations.selectExpr(
        *(f"{name} AS {role}_{name}" for name in (ZIP_PREFIX_COL, "lat", "lng"))
    )
    return df.join(prefixed_locations, f"{role}_{ZIP_PREFIX_COL}", "left").select(
        *(f"{role}_{name}" for name in ("id", "state", "lat", "lng"))
    )


def shipping_lanes(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Aggregate volume, freight, late orders and mean distance per seller state and customer state."""
    locations = materialize(zip_locations(geolocation))
    origins = with_coordinates(
        sellers.filter("seller_state IS NOT NULL"), "seller", locations
    )
    destinations = orders.select(
        "order_id", "customer_id", is_late().alias("is_late")
    ).join(
        with_coordinates(
            customers.filter("customer_state IS NOT NULL"), "customer", locations
        ),
        "customer_id",
    )
    lane_keys = ("seller_state", "customer_state")
    per_order = (
        items.groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("item_rows"), F.sum("freight_value").alias("freight_value")
        )
        .join(origins, "seller_id")
        .join(destinations, "order_id")
        .withColumn(
            "km",
            haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .groupBy("order_id", "is_late", *lane_keys)
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum("freight_value").alias("freight_value"),
            expr("sum(IF(km IS NULL, 0, item_rows)) AS located_items"),
            expr("sum(km * item_rows) AS km"),
        )
    )
    return per_order.groupBy(*lane_keys).agg(
        F.sum("item_rows").alias("item_rows"),
        total("freight_value").alias("freight_value"),
        count("*").alias("orders"),
        count_if("is_late").alias("late_orders"),
        F.sum("located_items").alias("located_items"),
        safe_divide("sum(km)", "sum(located_items)").alias("avg_distance_km"),
    )
