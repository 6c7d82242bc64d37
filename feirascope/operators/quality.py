"""Data quality checks for the documented order lifecycle and referential integrity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feirascope.functions.measures import (
    APPROVED_AT,
    DELIVERED,
    PURCHASED_AT,
    SHIPPED_AT,
)
from feirascope.operators.reshaping import union_by_name

ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

# Maps each rule name to its violation predicate. `greatest` skips nulls.
ORDER_RULES = {
    "unknown_status": f"order_status IS NULL OR order_status NOT IN {ORDER_STATUSES}",
    "no_purchase_time": f"{PURCHASED_AT} IS NULL",
    "no_delivery_time": f"order_status = 'delivered' AND {DELIVERED} IS NULL",
    "out_of_sequence": (
        f"{APPROVED_AT} < {PURCHASED_AT}"
        f" OR {SHIPPED_AT} < greatest({PURCHASED_AT}, {APPROVED_AT})"
        f" OR {DELIVERED} < greatest({PURCHASED_AT}, {APPROVED_AT}, {SHIPPED_AT})"
    ),
}

# Maps each referenced (table, column) to the foreign keys that reference it.
JOIN_PATHS = {
    ("market_orders", "order_id"): [
        ("order_items", "order_id"),
        ("order_payments", "order_id"),
        ("order_reviews", "order_id"),
    ],
    ("customers", "customer_id"): [("market_orders", "customer_id")],
    ("products", "product_id"): [("order_items", "product_id")],
    ("sellers", "seller_id"): [("order_items", "seller_id")],
    ("category_translation", "product_category_name"): [
        ("products", "product_category_name")
    ],
    ("geolocation", "geolocation_zip_code_prefix"): [
        ("customers", "customer_zip_code_prefix"),
        ("sellers", "seller_zip_code_prefix"),
    ],
}


def split_valid_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into (valid, invalid). Invalid rows list their violations in `broken_rules`."""
    rule_exprs = ", ".join(
        f"IF({predicate}, '{rule}', NULL)" for rule, predicate in ORDER_RULES.items()
    )
    has_violation = f"({' OR '.join(f'({predicate})' for predicate in ORDER_RULES.values())}) IS TRUE"
    invalid_orders = orders.filter(has_violation).selectExpr(
        "*", f"array_compact(array({rule_exprs})) AS broken_rules"
    )
    return orders.filter(f"NOT ({has_violation})"), invalid_orders


def audit_join_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report null keys, orphan rows and fan-out for each path in `JOIN_PATHS`.

    No join is executed. Join cardinality is the sum of the products of both sides' per-key counts,
    so a path with high fan-out costs no more to audit than a one-to-one path.
    """
    return union_by_name(
        _audit_join_target(tables, target, sources)
        for target, sources in JOIN_PATHS.items()
    )


def _audit_join_target(
    tables: Mapping[str, DataFrame],
    target: tuple[str, str],
    sources: Sequence[tuple[str, str]],
) -> DataFrame:
    join_sides = [target, *sources]
    join_keys = union_by_name(
        tables[name].selectExpr(f"{key} AS key", f"{i} AS side")
        for i, (name, key) in enumerate(join_sides)
    )
    key_counts = join_keys.groupBy("key").agg(
        expr("count_if(side = 0 AND key IS NOT NULL) AS matches"),
        *(
            expr(f"count_if(side = {i}) AS {name}")
            for i, (name, _) in enumerate(sources, start=1)
        ),
    )
    path_stats = (f"""struct(
            '{name}' AS from_table,
            '{target[0]}' AS to_table,
            coalesce(sum({name}), 0) AS from_rows,
            coalesce(sum({name}) FILTER (WHERE key IS NULL), 0) AS null_keys,
            coalesce(sum({name}) FILTER (WHERE key IS NOT NULL AND matches = 0), 0) AS orphan_rows,
            coalesce(sum({name} * matches), 0) AS joined_rows,
            coalesce(max(matches) FILTER (WHERE {name} > 0), 0) AS max_matches
        )""" for name, _ in sources)
    return key_counts.selectExpr(f"array({', '.join(path_stats)}) AS paths").selectExpr(
        "inline_outer(paths)"
    )
