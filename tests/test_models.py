"""Test fitted models against brute-force reference fits or by their accuracy on holdout months."""

import math
import random
import statistics
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from feirascope import Marketplace, Outputs
from feirascope.models import categories, hubs, medians, topics
from feirascope.models.delivery import DeliveryModel, build_shipments
from feirascope.plans import modelling
from feirascope.plans.shared_sql import ITEMS, LOCATIONS, ORDERS, POINTS
from feirascope.sources import schemas
from tests import markets, plain
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)

JUNE = datetime(2018, 6, 1)
HOLDOUT_ORDERS = f"{ORDERS} WHERE month BETWEEN DATE '2018-06-01' AND DATE '2018-08-01'"


def area_under_roc(df, score_col, label_col):
    labelled_pdf = df.dropna(subset=label_col).toPandas()
    positive = labelled_pdf[label_col].astype(bool)
    return (
        labelled_pdf[score_col].rank()[positive].mean() - (positive.sum() + 1) / 2
    ) / (~positive).sum()


def test_smoothing_matches_reference_grid_search(spark, data_dir):
    expected = []
    for seller, history in plain.demand_histories(
        markets.read(data_dir), lambda item: item["seller_id"]
    ).items():
        fits = []
        for alpha, beta in product([0.1, 0.3, 0.5, 0.7, 0.9], repeat=2):
            level, slope, sse = history[0], 0.0, 0.0
            for count in history[1:]:
                error = count - level - slope
                level = level + slope + alpha * error
                slope = slope + alpha * beta * error
                sse = sse + error**2
            fits.append((alpha, beta, sse, level, slope))
        min_sse = min(fit[2] for fit in fits)
        *best, level, slope = next(
            fit for fit in fits if fit[2] <= min_sse * (1 + 1e-9)
        )
        for lead in (1, 2, 3):
            value = level + lead * slope
            expected.append(
                (
                    seller,
                    plain.month_date(plain.MAY_2018 + lead),
                    *best,
                    value if value >= 1e-6 else 0.0,
                )
            )

    assert_rows(modelling.smoothed_demand_forecast(spark, data_dir), expected)


def test_blend_weights_are_no_worse_than_grid_search(spark, data_dir):
    rows = modelling.fit_blend_weights(spark, data_dir).collect()

    examples = [
        (
            history[n - 12],
            plain.predict_trend(history[:n], 1),
            sum(history[n - 3 : n]) / 3,
            history[n],
        )
        for history in plain.demand_histories(
            markets.read(data_dir), lambda item: item["seller_id"]
        ).values()
        for n in range(12, len(history))
    ]
    assert [row.examples for row in rows] == ([len(examples)] if examples else [])
    matrix = np.array(examples, dtype=float)

    def rmse(*weights):
        return math.sqrt(np.mean((matrix @ [*weights, -1]) ** 2))

    for _, *weights, fitted_rmse, default_rmse in rows:
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert (fitted_rmse, default_rmse) == pytest.approx(
            (rmse(*weights), rmse(0.5, 0.3, 0.2))
        )
        grid = [(s / 100, t / 100) for s in range(101) for t in range(101 - s)]
        assert fitted_rmse <= min(rmse(s, t, 1 - s - t) for s, t in grid) + 1e-9


def test_pooled_demand_covers_every_state_category_pair(spark, data_dir):
    result_df = modelling.demand_model_with_drivers(spark, data_dir)

    sql = f"""
    SELECT customer_state, category, target AS month, count(DISTINCT order_id) FILTER (month = target) AS actual_orders
    FROM (
        SELECT *, unnest([DATE '2018-06-01', DATE '2018-07-01', DATE '2018-08-01']) AS target
        FROM {ITEMS} JOIN {ORDERS} USING (order_id) WHERE customer_state IS NOT NULL
    ) sales
    GROUP BY customer_state, category, target HAVING min(sales.month) < DATE '2018-06-01'"""
    assert_matches_sql(result_df.drop("predicted_orders"), sql, data_dir)
    assert all(0 <= row.predicted_orders < math.inf for row in result_df.collect())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_pooled_demand_beats_seasonal_naive_and_blend_baselines(spark, data_root, size):
    rows = modelling.demand_model_with_drivers(spark, str(data_root / size)).collect()

    series = plain.demand_histories(
        markets.read(data_root / size),
        lambda item: (item["order"]["state"], item["category"]),
    )
    errors = defaultdict(float)
    for row in rows:
        history = series[row.customer_state, row.category]
        lead = row.month.month - 5
        errors["model"] += (row.predicted_orders - row.actual_orders) ** 2
        errors["blend"] += (plain.predict_blend(history, lead) - row.actual_orders) ** 2
        errors["last year"] += (
            ([0] * 12 + history)[lead - 13] - row.actual_orders
        ) ** 2
    assert min(errors, key=errors.get) == "model"


def test_pooled_demand_ignores_orders_after_the_cutoff(spark, awkward_dir, tmp_path):
    tables = markets.make_edge_case_market()
    tables["orders"] = [
        order for order in tables["orders"] if order[3] and order[3] < JUNE
    ]

    truncated_result_df = modelling.demand_model_with_drivers(
        spark, markets.write(tmp_path, tables)
    )

    full_result_df = modelling.demand_model_with_drivers(spark, awkward_dir)
    assert_rows(
        truncated_result_df.drop("actual_orders"),
        collect_sorted_rows(full_result_df.drop("actual_orders")),
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.72)])
def test_late_delivery_risk_meets_min_auc(spark, data_root, size, least_area):
    result_df = modelling.late_delivery_risk(spark, str(data_root / size))

    assert area_under_roc(result_df, "late_probability", "is_late") >= least_area


@pytest.mark.parametrize(("size", "most_error"), [("sf0.01", 1), ("sf0.1", 0.92)])
def test_delivery_time_model_beats_median_baseline(spark, data_root, size, most_error):
    result_pdf = (
        modelling.delivery_time_model(spark, str(data_root / size)).dropna().toPandas()
    )

    with connect_duckdb(data_root / size) as connection:
        train_filter = "greatest(order_purchase_timestamp, order_delivered_customer_date) < DATE '2018-06-01'"
        ((median,),) = connection.execute(
            f"SELECT median(delivery_days) FROM {ORDERS} WHERE {train_filter}"
        ).fetchall()
    mae = (result_pdf.predicted_days - result_pdf.delivery_days).abs().mean()
    assert mae < most_error * (median - result_pdf.delivery_days).abs().mean()


DELIVERY_MODELS = pytest.mark.parametrize(
    ("job", "name", "prediction", "outcome", "highest"),
    [
        (
            modelling.late_delivery_risk,
            "lateness_model",
            "late_probability",
            "is_late",
            1,
        ),
        (
            modelling.delivery_time_model,
            "delivery_time_model",
            "predicted_days",
            "delivery_days",
            1e6,
        ),
    ],
    ids=["lateness", "duration"],
)


@DELIVERY_MODELS
def test_saved_delivery_model_uses_only_checkout_features(
    spark, awkward_dir, tmp_path, job, name, prediction, outcome, highest
):
    result_df = job(spark, awkward_dir, tmp_path / "out")

    assert_matches_sql(
        result_df.drop(prediction),
        f"SELECT order_id, {outcome} FROM {HOLDOUT_ORDERS}",
        awkward_dir,
    )
    assert all(0 <= row[prediction] <= highest for row in result_df.collect())
    tables = markets.make_edge_case_market()
    tables["orders"] = [
        (
            (*order[:2], "created", order[3], None, None, None, order[7])
            if order[3] and order[3] >= JUNE
            else order
        )
        for order in tables["orders"]
    ]
    checkout_dir = markets.write(tmp_path / "checkout", tables)
    market = Marketplace.at(spark, checkout_dir)
    shipments_df = build_shipments(
        market, market.orders.join(result_df, "order_id", "left_semi")
    )
    saved_model = DeliveryModel.load(Outputs(spark, tmp_path / "out"), name)
    for rescored_df in (
        getattr(saved_model, prediction)(shipments_df),
        job(spark, checkout_dir),
    ):
        assert_rows(
            rescored_df.drop(outcome), collect_sorted_rows(result_df.drop(outcome))
        )


@DELIVERY_MODELS
@pytest.mark.parametrize("past_orders", [0, 1, 4])
def test_delivery_models_handle_insufficient_training_data(
    spark, tmp_path, past_orders, job, name, prediction, outcome, highest
):
    orders = [
        (f"o{n}", "c", None, "2018-01-01", None, None, "2018-01-05", "2018-01-09")
        for n in range(past_orders)
    ]
    orders.append(
        ("new", "c", None, "2018-08-31 23:59:59", None, None, None, "2018-09-09")
    )

    (row,) = job(
        spark, markets.write(tmp_path, {"orders": orders}), tmp_path / "out"
    ).collect()

    assert 0 <= row[prediction] <= highest and row[outcome] is None
    assert Outputs(spark, tmp_path / "out").versions(name)


@pytest.mark.parametrize("market", ["typical", "awkward"])
def test_low_score_odds_match_newtons_method(spark, request, market):
    input_dir = request.getfixturevalue(f"{market}_dir")
    with connect_duckdb(input_dir) as connection:
        sql = f"""SELECT 1, is_late, delivery_days, review_score <= 2 FROM order_reviews JOIN {ORDERS} USING (order_id)
            WHERE review_score IS NOT NULL AND delivery_days IS NOT NULL"""
        examples = np.array(connection.execute(sql).fetchall(), dtype=float)
    features = examples[:, :3]
    labels = examples[:, 3]
    coefficients = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ coefficients))
        coefficients += np.linalg.solve(
            (features.T * p * (1 - p)) @ features, features.T @ (labels - p)
        )

    terms = zip(
        ["intercept", "is_late", "delivery_days"], coefficients.tolist(), strict=True
    )
    assert_rows(
        modelling.low_score_drivers(spark, input_dir),
        [(t, c, math.exp(c), len(examples)) for t, c in terms],
    )


@pytest.mark.parametrize(
    "scores", [[], [1], [5, 5], [5, 5, 1, 1]], ids=["none", "one", "alike", "separable"]
)
def test_low_score_odds_without_a_unique_fit(spark, tmp_path, scores):
    tables = {
        "orders": [
            (f"o{n}", "c", None, JUNE, None, None, JUNE + timedelta(days=n))
            for n in range(len(scores))
        ],
        "reviews": [(f"r{n}", f"o{n}", score) for n, score in enumerate(scores)],
    }

    result_df = modelling.low_score_drivers(spark, markets.write(tmp_path, tables))

    assert_rows(
        result_df.select("term", "examples"),
        [(t, len(scores)) for t in ("intercept", "is_late", "delivery_days")],
    )


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_review_text_model_meets_min_auc(spark, data_root, size, least_area):
    result_df = modelling.review_text_low_score(spark, str(data_root / size))

    assert area_under_roc(result_df, "low_probability", "is_low") >= least_area


def test_every_recent_comment_is_scored(spark, data_dir):
    result_df = modelling.review_text_low_score(spark, data_dir)

    sql = """SELECT review_id, order_id, review_score <= 2 AS is_low FROM order_reviews
        WHERE review_comment_message IS NOT NULL AND review_creation_date >= DATE '2018-06-01'"""
    assert_matches_sql(result_df.drop("low_probability"), sql, data_dir)
    assert all(0 <= row.low_probability <= 1 for row in result_df.collect())


def test_text_score_ignores_case_and_unicode_normalization_form(spark, tmp_path):
    # Synthetic review comments.
    complaint = "péssimo, não chegou à estação"
    train_rows = [
        ("r", "o", score, None, text, "2018-01-01")
        for score, text in [(1, complaint), (5, "ótimo, chegou")] * 5
    ]
    variants = [
        complaint,
        complaint.upper(),
        unicodedata.normalize("NFD", complaint.title()),
    ]
    holdout_rows = [("r", "o", None, None, text, "2018-06-01") for text in variants]

    result_df = modelling.review_text_low_score(
        spark, markets.write(tmp_path, {"reviews": train_rows + holdout_rows})
    )

    (probability,) = {row.low_probability for row in result_df.collect()}
    assert probability > 0.9


def test_topic_model_recovers_known_topics_and_monthly_shares(spark):
    # Synthetic review comments: mostly about delays in January and mostly about damage in February.
    rng = random.Random(1)
    delay = ["atraso", "prazo", "demora", "correio", "espera", "semanas"]
    damage = ["quebrado", "caixa", "amassada", "trincado", "defeito", "rasgada"]
    review_topics = [("2018-01-09", delay)] * 80 + [("2018-01-09", damage)] * 20
    review_topics += [("2018-02-09", delay)] * 30 + [("2018-02-09", damage)] * 70
    comments = [
        (" que não ".join(rng.sample(words, 4)), day) for day, words in review_topics
    ]
    reviews = [(f"r{n}", "o", 1, None, *comment) for n, comment in enumerate(comments)]
    reviews += reviews[:9]
    reviews += [
        ("happy", "o", 5, None, "adorei", "2018-01-09"),
        ("blank", "o", 1, None, " ", "2018-01-09"),
    ]

    result = topics.complaint_topics(
        markets.make_df(spark, schemas.REVIEWS, reviews), topics=2
    )

    unassigned, *result = result.orderBy("topic_id").collect()
    assert unassigned[1:4] == (topics.UNASSIGNED, None, 1)
    assert {
        (row.month.month, frozenset(row.top_words.split(", "))): row.reviews
        for row in result
    } == {
        (1, frozenset(delay)): 80,
        (1, frozenset(damage)): 20,
        (2, frozenset(delay)): 30,
        (2, frozenset(damage)): 70,
    }
    assert all(
        row.topic_share == pytest.approx(row.reviews / 100, abs=0.1) for row in result
    )


def test_rare_words_are_assigned_to_topics_by_cooccurrence(spark):
    # Synthetic review comments. March has only rare words, one of which occurs nowhere else.
    january = (
        ["atraso prazo"] * 30
        + ["caixa quebrada"] * 20
        + ["atraso prazo extraviado", "caixa lascada"]
    )
    march = ["extraviado", "extraviado", "lascada", "sozinha"]
    comments = [(text, "2018-01-09") for text in january] + [
        (text, "2018-03-09") for text in march
    ]
    reviews_df = markets.make_df(
        spark,
        schemas.REVIEWS,
        [(f"r{n}", "o", 1, None, *c) for n, c in enumerate(comments)],
    )

    result_df = topics.complaint_topics(reviews_df, topics=2).where("month(month) = 3")

    expected = [
        ("atraso, prazo, extraviado", 2, 0.5),
        ("caixa, quebrada, lascada", 1, 0.25),
        (None, 1, 0.25),
    ]
    assert_rows(result_df.drop("month", "topic_id"), expected)


def test_topic_of_rare_words_is_recovered_from_large_vocabulary(spark):
    # Synthetic review comments. The third topic's words are rarer than all others and appear only in titles.
    rng, reviews = random.Random(4), []
    for month, (stem, size, frequency) in enumerate(
        [("atraso", 1100, 12), ("dano", 1100, 12), ("сбой", 200, 8)], start=1
    ):
        for words in (rng.sample(range(size), size) for _ in range(frequency)):
            for text in (
                " ".join(f"{stem}{n}" for n in words[start : start + 20])
                for start in range(0, size, 20)
            ):
                text_fields = (text, None) if month == 3 else (None, text)
                reviews.append(
                    (f"r{len(reviews)}", "o", 1, *text_fields, f"2018-0{month}-09")
                )

    result_df = topics.complaint_topics(
        markets.make_df(spark, schemas.REVIEWS, reviews), topics=3
    ).where("reviews > 0")

    assert_rows(
        result_df.selectExpr(
            "month(month)", "left(top_words, 4)", "reviews", "topic_share"
        ),
        [(1, "atra", 660, 1.0), (2, "dano", 660, 1.0), (3, "сбой", 80, 1.0)],
    )


def test_topic_shares_sum_to_one_per_month(spark, data_dir):
    totals_df = (
        modelling.review_complaint_topics(spark, data_dir)
        .groupBy("month")
        .sum("reviews", "topic_share")
    )

    sql = """SELECT month, count(*) AS reviews, 1.0::DOUBLE AS share FROM (
        SELECT DISTINCT review_id, concat_ws(' ', review_comment_title, review_comment_message),
            date_trunc('month', review_creation_date)::DATE AS month
        FROM order_reviews
        WHERE review_score <= 2 AND coalesce(review_comment_title, review_comment_message) IS NOT NULL
    ) GROUP BY month"""
    assert_matches_sql(totals_df.toDF("month", "reviews", "share"), sql, data_dir)


@pytest.mark.parametrize(("size", "least_accuracy"), [("sf0.01", 0.3), ("sf0.1", 0.38)])
def test_categories_are_inferred_and_only_missing_ones_filled(
    spark, data_root, tmp_path, size, least_accuracy
):
    inferred_df = modelling.infer_product_categories(
        spark, str(data_root / size), tmp_path
    )

    predictions = {row.product_id: row for row in inferred_df.collect()}
    tables = markets.read(data_root / size)
    sold_products = [
        predictions[key]
        for key in {item["product_id"] for item in tables["order_items"]}
        & predictions.keys()
    ]
    assert (
        statistics.fmean(
            label == predicted for _, label, predicted in sold_products if label
        )
        >= least_accuracy
    )
    products = (product.values() for product in tables["products"])
    expected = [
        (key, label or predictions[key].predicted_category, *rest)
        for key, label, *rest in products
    ]
    assert_rows(Outputs(spark, tmp_path).read("categorised_products"), expected)


def test_category_prediction_has_no_target_leakage(spark):
    tables = markets.make_edge_case_market()
    items_df = markets.make_df(spark, schemas.ORDER_ITEMS, tables["order_items"])

    def predict_with_label(category):
        products = [
            (key, category if key == "p7" else label, *rest)
            for key, label, *rest in tables["products"]
        ]
        predictions_df = categories.predict_categories(
            markets.make_df(spark, schemas.PRODUCTS, products), items_df
        )
        return predictions_df.where("product_id = 'p7'").first().predicted_category

    assert (
        predict_with_label(None)
        == predict_with_label("mesa")
        == predict_with_label("its own")
        is not None
    )


def test_category_predictions_match_leave_one_out_reference(spark):
    rng = random.Random(3)
    labels = [
        None,
        "alone",
        *rng.choices(["mesa", "Mesa", "cama", "sofá", None], k=150),
    ]
    weights = [
        30_000,
        *(rng.choice([None, 0, 100, 300, 900, 5000]) for _ in labels[1:]),
    ]
    sellers = [rng.sample(range(12), rng.randrange(4)) for _ in labels]
    products = [
        (f"p{n}", label, None, None, None, weights[n]) for n, label in enumerate(labels)
    ]
    items = [
        (f"o{n}", seller, f"p{n}", f"s{seller}")
        for n, seller_ids in enumerate(sellers)
        for seller in seller_ids
    ]
    priors = [
        {"any": 60}
        | ({f"{weight} g": 60} if weight else {})
        | dict.fromkeys(seller_ids, 2)
        for weight, seller_ids in zip(weights, sellers, strict=True)
    ]

    def predict_leave_one_out(n):
        train_ids = [i for i, label in enumerate(labels) if label and i != n]
        class_counts = Counter(labels[i] for i in train_ids)
        joint_counts = Counter(
            (feature, labels[i]) for i in train_ids for feature in priors[i]
        )

        def score(label):
            ratios = (
                joint_counts[feature, label]
                / class_counts[label]
                * len(train_ids)
                / prior
                for feature, prior in priors[n].items()
            )
            return math.log(class_counts[label]) + math.fsum(map(math.log1p, ratios))

        return max(sorted(class_counts), key=score)

    result_df = categories.predict_categories(
        markets.make_df(spark, schemas.PRODUCTS, products),
        markets.make_df(spark, schemas.ORDER_ITEMS, items * 2),
    )

    assert_rows(
        result_df.select("product_id", "predicted_category"),
        [(f"p{n}", predict_leave_one_out(n)) for n in range(len(labels))],
    )


def min_total_distance(points):
    """Return the minimum total distance to the points, using nested ternary search since the objective is convex."""

    def minimize(objective, coordinates):
        low, high = coordinates.min(), coordinates.max()
        for _ in range(45):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return minimize(
        lambda x: minimize(lambda y: np.abs(points - complex(x, y)).sum(), points.imag),
        points.real,
    )


def assert_geometric_medians(rows, points):
    groups = defaultdict(list)
    for prefix, lat, lng in points:
        groups[prefix].append(complex(lng, lat))
    assert sorted((row[0], row.points) for row in rows) == sorted(
        (prefix, len(g)) for prefix, g in groups.items()
    )
    for row in rows:
        group = np.array(groups[row[0]])
        assert row.total_distance == pytest.approx(
            np.abs(group - complex(row.lng, row.lat)).sum()
        )
        assert row.total_distance <= 1.001 * min_total_distance(group)


def test_zip_medians(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        points = connection.execute(f"FROM {POINTS}").fetchall()

    assert_geometric_medians(
        modelling.zip_median_points(spark, data_dir).collect(), points
    )


def test_medians_of_gridded_prefixes(spark):
    rng = random.Random(2)

    def make_cluster(count, lat, lng, stddev):
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(count)]

    distributions = {
        "town with strays": make_cluster(20_000, -23, -46, 0.02)
        + make_cluster(300, 46, 23, 1),
        "twin towns": make_cluster(500, 0, 0, 0.1) + make_cluster(500, 9, 9, 0.1),
        "one street": [(n**3 / 1e9, 5.0) for n in range(999)],
        "pinpoint majority": make_cluster(510, 1, 1, 1e-9) + make_cluster(490, 3, 3, 1),
        "three towns": make_cluster(99, 0, 0, 0.01)
        + make_cluster(99, 0, 8, 0.01)
        + make_cluster(99, 2.31, 4, 0.01),
        "alone": [(1.5, 2.5)],
        "neighbours": [(-23.000001, -46.0), (-23.0, -46.000001)],
    }
    points = [
        (name, *point) for name, group in distributions.items() for point in group
    ]
    points_df = spark.createDataFrame(
        points, "zip_code_prefix STRING, lat DOUBLE, lng DOUBLE"
    )

    assert_geometric_medians(medians.geometric_medians(points_df).collect(), points)


def assert_hubs_converged(sites, wanted):
    sites_by_hub = defaultdict(list)
    for site in sites:
        sites_by_hub[site.hub_id, site.hub_lat, site.hub_lng].append(site)
    hub_count = min(wanted, len({(site.lat, site.lng) for site in sites}))
    assert sorted(hub_id for hub_id, *_ in sites_by_hub) == list(
        range(1, hub_count + 1)
    )
    for (_, *hub), group in sites_by_hub.items():
        weights = [site.orders for site in group]
        centroid = [
            statistics.fmean([site[axis] for site in group], weights)
            for axis in ("lat", "lng")
        ]
        assert math.dist(hub, centroid) <= 0.01
        for site in group:
            min_distance = min(
                math.dist((site.lat, site.lng), other) for _, *other in sites_by_hub
            )
            assert math.dist((site.lat, site.lng), hub) <= min_distance + 1e-9


def test_hubs_converge(spark, data_dir):
    result_df = modelling.delivery_hubs(spark, data_dir)

    sql = f"""SELECT prefix AS zip_code_prefix, count(*) AS orders, lat, lng
        FROM {ORDERS} JOIN {LOCATIONS} ON prefix = customer_zip_code_prefix GROUP BY ALL"""
    assert_matches_sql(result_df.select(result_df.columns[:4]), sql, data_dir)
    assert_hubs_converged(result_df.collect(), wanted=10)


def test_no_hub_is_empty_when_orders_are_skewed_to_one_location(spark):
    sites = [(f"big {n}", 10**9, 0.1, 0.1) for n in range(500)] + [
        (f"small {n}", 1, 0.1, n * 1e-7) for n in range(11)
    ]

    result_df = hubs.place_hubs(
        spark.createDataFrame(
            sites, "zip_code_prefix STRING, orders LONG, lat DOUBLE, lng DOUBLE"
        )
    )

    assert_hubs_converged(result_df.collect(), wanted=10)
