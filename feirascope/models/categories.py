"""Predict a product's category from its sellers, price and dimensions with naive Bayes.

Sellers specialize, and categories differ in product price and weight. The model is a table of counts,
so a product's own contribution can be subtracted exactly. Every prediction is therefore leave-one-out,
and agreement with the known categories estimates accuracy without target leakage.

Nearly every category occurs in every price or size bin. Scores are therefore accumulated within each
product's row, which avoids a cross join of products and categories.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    from_json,
    inline_outer,
    lit,
    ln,
    log1p,
    log2,
    transform,
    try_divide,
    when,
    zip_with,
)

from feirascope.operators.reshaping import union_by_name
from feirascope.sources.scratch import materialize

CATEGORY = "product_category_name"
_DIMENSION_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_BINS_PER_DOUBLING = 2
# Pseudo-counts, in products, that smooth each feature's counts towards the overall category distribution.
_SELLER_PRIOR, _BAND_PRIOR = 2, 60
# A product's label is missing, differs from the candidate category, or matches it.
_EVIDENCE_CASES = ("if_none", "if_other", "if_own")


def predict_categories(products: DataFrame, items: DataFrame) -> DataFrame:
    """Add a `predicted_category` column, which is null only if no other product has a category."""
    labelled = products.filter(col(CATEGORY).isNotNull())
    category_sizes = materialize(_index_and_count_categories(labelled))
    category_index = broadcast(category_sizes.drop("size"))
    features = materialize(_extract_features(products, items))
    exploded = features.withColumn("clue", explode("clues"))
    counts = (
        exploded.groupBy("clue", "of_seller", CATEGORY)
        .agg(count("*").alias("together"))
        .join(category_sizes, CATEGORY)
    )
    evidence = materialize(
        counts.select(
            "clue", "of_seller", "candidate", *_leave_one_out_evidence(labelled.count())
        )
    )

    features = features.join(category_index, CATEGORY, "left").withColumnRenamed(
        "candidate", "own"
    )
    seller_scores = _seller_scores(
        features.filter("of_seller"), evidence.filter("of_seller")
    )
    predictions = (
        features.filter("NOT of_seller")
        .groupBy("product_id")
        .agg(
            expr(
                "flatten(collect_list(transform(clues, clue -> named_struct('clue', clue, 'own', own)))) AS bands"
            )
        )
        .join(seller_scores.hint("merge"), "product_id", "left")
        .withColumn(
            "scores",
            _score_candidates(category_sizes, evidence.filter("NOT of_seller")),
        )
        .selectExpr(
            "product_id", "array_position(scores, array_max(scores)) - 1 AS candidate"
        )
        .join(category_index, "candidate", "left")
        .selectExpr("product_id", f"{CATEGORY} AS predicted_category")
    )
    return products.join(predictions.hint("merge"), "product_id", "left")


def _index_and_count_categories(labelled: DataFrame) -> DataFrame:
    """Return each category's `size` and `candidate` index. Indices follow name order, so ties break alphabetically."""
    return (
        labelled.groupBy(CATEGORY)
        .agg(count("*").alias("size"))
        .selectExpr(f"sort_array(collect_list(struct({CATEGORY}, size))) AS categories")
        .selectExpr("posexplode(categories) AS (candidate, category)")
        .select("candidate", "category.*")
    )


def _leave_one_out_evidence(n_labelled: int) -> list[Column]:
    """Return a feature's log weight for a candidate in each case, excluding the product itself from the counts."""
    prior = when(col("of_seller"), _SELLER_PRIOR).otherwise(_BAND_PRIOR)

    def log_weight(n_others: int, own_count: int) -> Column:
        likelihood = try_divide(col("together") - own_count, col("size") - own_count)
        return coalesce(_to_fixed_point(log1p(likelihood * n_others / prior)), lit(0))

    return [
        log_weight(n_labelled, 0).alias("if_none"),
        log_weight(n_labelled - 1, 0).alias("if_other"),
        log_weight(n_labelled - 1, 1).alias("if_own"),
    ]


def _seller_scores(features: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return a `by_sellers` map per product, with the summed evidence for each category its sellers sell in."""
    seller_evidence = evidence.groupBy("clue").agg(
        expr("collect_list(struct(candidate, if_none, if_other, if_own)) carried")
    )
    return (
        features.withColumn("clue", explode("clues"))
        .join(seller_evidence.hint("merge"), "clue")
        .selectExpr(
            "product_id",
            """transform(carried, c -> struct(c.candidate, CASE
                WHEN own IS NULL THEN c.if_none WHEN own = c.candidate THEN c.if_own ELSE c.if_other
            END AS evidence)) AS carried""",
        )
        # Repartition before exploding each seller's candidates, so fewer rows are shuffled.
        .repartition("product_id")
        .select("product_id", inline_outer("carried"))
        .groupBy("product_id", "candidate")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("product_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(candidate, evidence))) AS by_sellers"
            )
        )
    )


def _score_candidates(category_sizes: DataFrame, bin_evidence: DataFrame) -> Column:
    """Score each candidate from a product's `bands` and `by_sellers`, or null if no other product has that category.

    The data collected to the driver is bounded by categories times bins, regardless of the number of products.
    """
    log_sizes = (
        _to_fixed_point(ln(col("size") - int(case == "if_own"))).alias(case)
        for case in _EVIDENCE_CASES
    )
    candidates = sorted(category_sizes.select("candidate", *log_sizes).collect())
    log_priors = {case: [row[case] for row in candidates] for case in _EVIDENCE_CASES}
    evidence_by_bin = defaultdict(
        lambda: {case: [0] * len(candidates) for case in _EVIDENCE_CASES}
    )
    for row in bin_evidence.collect():
        for case in _EVIDENCE_CASES:
            evidence_by_bin[row.clue][case][row.candidate] = row[case]
    weights_schema = (
        f"struct<{', '.join(f'{case}: array<long>' for case in _EVIDENCE_CASES)}>"
    )
    prior_weights = from_json(lit(json.dumps(log_priors)), weights_schema)
    bin_weights = from_json(
        lit(json.dumps(evidence_by_bin)), f"map<string, {weights_schema}>"
    )

    def select_weights(label: Column, weights: Column) -> Column:
        before = F.slice(weights["if_other"], 1, label)
        after = F.slice(weights["if_other"], label + 2, len(candidates))
        labelled_weights = concat(before, array(weights["if_own"][label]), after)
        return when(label.isNull(), weights["if_none"]).otherwise(labelled_weights)

    def add_bin_weights(scores: Column, feature: Column) -> Column:
        updated = zip_with(
            scores,
            select_weights(feature["own"], feature["weights"]),
            lambda x, y: x + y,
        )
        # A bin with no labelled products has null weights.
        return coalesce(updated, scores)

    label = expr("IF(size(array_distinct(bands.own)) = 1, bands[0].own, NULL)")
    bins = transform(
        "bands",
        lambda feature: feature.withField("weights", bin_weights[feature["clue"]]),
    )
    scores = aggregate(bins, select_weights(label, prior_weights), add_bin_weights)
    return transform(
        scores,
        lambda score, candidate: score + coalesce(col("by_sellers")[candidate], lit(0)),
    )


def _extract_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's feature arrays (`clues`) with its category. All products share one constant feature."""

    def log_bin(column: str) -> Column:
        return concat(lit(f"{column} "), floor(log2(column) * _BINS_PER_DOUBLING))

    def pack_features(
        df: DataFrame, *features: Column, is_seller: bool = False
    ) -> DataFrame:
        non_null = array_compact(array(*features))
        return df.select(
            "product_id", non_null.alias("clues"), lit(is_seller).alias("of_seller")
        )

    sellers = items.select("product_id", "seller_id").distinct()
    prices = (
        items.filter("price > 0")
        .groupBy("product_id")
        .agg(expr("sqrt(min(price) * max(price)) AS price"))
    )
    feature_dfs = [
        pack_features(sellers, concat(lit("seller "), "seller_id"), is_seller=True),
        pack_features(prices, log_bin("price")),
        pack_features(products, lit("any"), *map(log_bin, _DIMENSION_COLUMNS)),
    ]
    return union_by_name(feature_dfs).join(
        products.select("product_id", CATEGORY), "product_id"
    )


def _to_fixed_point(value: Column) -> Column:
    """Convert to fixed point. Integer sums are order-independent, so partitioning cannot affect tie-breaking."""
    return floor(value * 1e9)
