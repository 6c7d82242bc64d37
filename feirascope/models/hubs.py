"""Place regional hubs by running k-means on zip prefixes, weighted by order count."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr

from feirascope.operators.customers import with_customer
from feirascope.operators.geography import ZIP_PREFIX_COL, zip_locations
from feirascope.sources.scratch import materialize

# A hub has converged once it is within this many degrees of the weighted mean of its prefixes.
_CONVERGENCE_TOLERANCE = 0.005

Point = tuple[float, float]


def demand_sites(
    orders: DataFrame, customers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Return `orders`, `lat` and `lng` for every zip prefix with at least one order and a known location."""
    return (
        with_customer(orders, customers, [f"customer_{ZIP_PREFIX_COL}"])
        .groupBy(col(f"customer_{ZIP_PREFIX_COL}").alias(ZIP_PREFIX_COL))
        .agg(count("*").alias("orders"))
        .join(zip_locations(geolocation), ZIP_PREFIX_COL)
    )


def place_hubs(sites: DataFrame, n_hubs: int = 10, seed: int = 7) -> DataFrame:
    """Cluster the output of `demand_sites` and add the `hub_id`, `hub_lat` and `hub_lng` of each site's nearest hub.

    No cluster is empty, and there are fewer than `n_hubs` only if there are fewer distinct locations.
    Spark's k-means guarantees neither, so its centroids are validated and corrected where needed.
    """
    sites = materialize(sites)
    centroids = [(0.0, 0.0)]
    if n_hubs > 1 and not sites.isEmpty():
        points = sites.select(
            "orders", array_to_vector(array("lat", "lng")).alias("features")
        )
        model = KMeans(
            k=n_hubs,
            seed=seed,
            weightCol="orders",
            maxIter=200,
            tol=_CONVERGENCE_TOLERANCE / 5,
        ).fit(points)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    return _assign_nearest_hub(sites, _run_lloyd_iterations(sites, centroids, n_hubs))


def _assign_nearest_hub(sites: DataFrame, centroids: list[Point]) -> DataFrame:
    hubs = ", ".join(
        f"struct({i} AS id, {lat!r}D AS lat, {lng!r}D AS lng)"
        for i, (lat, lng) in enumerate(centroids, 1)
    )
    nearest = f"array_min(transform(array({hubs}), hub -> struct(hypot(lat - hub.lat, lng - hub.lng), hub))).hub"
    return sites.selectExpr("*", f"{nearest} AS hub").selectExpr(
        *sites.columns, "hub.id AS hub_id", "hub.lat AS hub_lat", "hub.lng AS hub_lng"
    )


def _run_lloyd_iterations(
    sites: DataFrame, centroids: list[Point], n_hubs: int
) -> list[Point]:
    """Run Lloyd's algorithm, dropping empty clusters and reseeding at an outlying site while there are too few.

    Each iteration reduces the weighted sum of squared distances, so the loop terminates.
    """
    while True:
        # Collect one row per non-empty cluster.
        clusters = (
            _assign_nearest_hub(sites, centroids)
            .groupBy("hub_lat", "hub_lng")
            .agg(
                expr(
                    "struct(sum(lat * orders) / sum(orders), sum(lng * orders) / sum(orders)) AS mean"
                ),
                expr(
                    "array_distinct(array(min(struct(lat, lng)), max(struct(lat, lng)))) AS ends"
                ),
            )
            .collect()
        )
        means = [tuple(cluster.mean) for cluster in clusters]
        candidates = [
            (math.dist(site, c.mean), tuple(site))
            for c in clusters
            if len(c.ends) > 1
            for site in c.ends
        ]
        if len(clusters) < n_hubs and candidates:
            centroids = [*means, max(candidates)[1]]
        elif any(
            math.dist(c.mean, (c.hub_lat, c.hub_lng)) > _CONVERGENCE_TOLERANCE
            for c in clusters
        ):
            centroids = means
        else:
            non_empty = {(c.hub_lat, c.hub_lng) for c in clusters}
            return [
                centroid
                for centroid in dict.fromkeys(centroids)
                if centroid in non_empty
            ] or centroids
