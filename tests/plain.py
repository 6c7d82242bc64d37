"""Pure-Python reference implementations of the analyses, using lists of dicts and exact fractions."""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import takewhile

from feirascope.operators.brief_sections import EVIDENCE_SECTIONS
from feirascope.operators.briefs import SECTION_TITLES

MAY_2018 = 2018 * 12 + 4


def month_number(timestamp):
    return timestamp.year * 12 + timestamp.month - 1


def month_date(month_index):
    return date(month_index // 12, month_index % 12 + 1, 1)


def predict_trend(history, lead):
    """Fit a least-squares line to the last 12 counts and extrapolate `lead` months ahead."""
    window = history[-12:]
    x_mean = Fraction(len(window) - 1, 2)
    y_mean = Fraction(sum(window), len(window))
    variance = sum((x - x_mean) ** 2 for x in range(len(window)))
    slope = sum((x - x_mean) * (y - y_mean) for x, y in enumerate(window)) / variance
    return y_mean + slope * (x_mean + lead)


def predict_blend(history, lead):
    if len(history) < 2:
        return sum(history)
    recent_mean = Fraction(sum(history[-3:]), len(history[-3:]))
    if len(history) < 12:
        return max(round((6 * recent_mean + 4 * predict_trend(history, lead)) / 10), 0)
    return max(
        round(
            (
                5 * history[-12:][(lead - 1) % 12]
                + 3 * predict_trend(history, lead)
                + 2 * recent_mean
            )
            / 10
        ),
        0,
    )


def sold_items(market):
    """Return order items enriched with `category`, `amount` and `order` (None if unmatched)."""
    translations = dict(row.values() for row in market["category_translation"])
    categories = {
        row["product_id"]: row["product_category_name"] for row in market["products"]
    }
    orders = {row["order_id"]: row for row in placed_orders(market)}
    return [
        {
            **item,
            "category": translations.get(name := categories.get(item["product_id"]))
            or name
            or "unknown",
            "amount": (item["price"] or 0) + (item["freight_value"] or 0),
            "order": orders.get(item["order_id"]),
        }
        for item in market["order_items"]
    ]


def placed_orders(market):
    """Return orders enriched with the customer's `state` and the purchase `month` number."""
    states = {row["customer_id"]: row["customer_state"] for row in market["customers"]}
    return [
        {
            **order,
            "state": states.get(order["customer_id"]),
            "month": order["order_purchase_timestamp"]
            and month_number(order["order_purchase_timestamp"]),
        }
        for order in market["orders"]
    ]


def demand_histories(market, segment_key):
    """Return each segment's monthly distinct order counts, from its first month through May 2018."""
    dated_items = (
        item for item in sold_items(market) if item["order"] and item["order"]["month"]
    )
    monthly_counts = defaultdict(Counter)
    for segment, _, month in {
        (segment_key(item), item["order_id"], item["order"]["month"])
        for item in dated_items
    }:
        monthly_counts[segment][month] += 1
    series = {
        segment: [counts[m] for m in range(min(counts), MAY_2018 + 1)]
        for segment, counts in monthly_counts.items()
    }
    return {segment: history for segment, history in series.items() if history}


def _round_decimal(value, places):
    return Decimal(round(Fraction(value) * 10**places)).scaleb(-places)


def _format_money(amount):
    return f"BRL {_round_decimal(amount, 2):,}"


def _format_number(value):
    return str(_round_decimal(value, 2)).removesuffix("0")


def _format_percent(count, total):
    return f"{_round_decimal(_round_decimal(Fraction(count, total), 4) * 100, 1)}%"


def _overview_figures(order_count, revenue):
    return [
        f"{order_count:,}",
        _format_money(revenue),
        _format_money(Fraction(revenue) / max(order_count, 1)),
    ]


def _recent_revenue_figures(amounts):
    revenue = defaultdict(int)
    for month, amount in amounts:
        if month and month <= MAY_2018 + 3:
            revenue[month] += amount
    return [
        f"{month_date(month):%Y-%m}|{_format_money(revenue[month])}"
        for month in sorted(revenue)[-3:]
    ]


def _top_five_figures(rows, group_col, amount_col):
    totals = defaultdict(int)
    order_ids = defaultdict(set)
    for row in rows:
        if row[group_col] is not None:
            totals[row[group_col]] += row[amount_col] or 0
            order_ids[row[group_col]].add(row["order_id"])
    top_groups = sorted(totals, key=lambda name: (-totals[name], name))[:5]
    return [
        f"{name}|{_format_money(totals[name])}|{len(order_ids[name]):,}"
        for name in top_groups
    ]


def _forecast_figures(demand):
    months = range(min(demand), max(demand) + 1) if demand else []
    train_months = [month for month in months if month <= MAY_2018]
    origin = max(train_months, default=MAY_2018)
    predicted = {
        origin + lead: predict_blend([demand[month] for month in train_months], lead)
        for lead in (1, 2, 3)
    }
    figures = [
        f"{month_date(month):%Y-%m}|{count:,}" for month, count in predicted.items()
    ]
    if abs_errors := [
        abs(count - demand[month])
        for month, count in predicted.items()
        if month in months
    ]:
        rmse = math.hypot(*abs_errors) / math.sqrt(len(abs_errors))
        figures.append(
            f"{_format_number(rmse)}|{_format_number(Fraction(sum(abs_errors), len(abs_errors)))}"
        )
    return figures


def _review_figures(reviews):
    if not reviews:
        return []
    scores = [
        review["review_score"]
        for review in reviews
        if review["review_score"] is not None
    ]
    mean = [_format_number(Fraction(sum(scores), len(scores)))] if scores else []
    distinct_count = len({review["review_id"] for review in reviews})
    return [
        f"{distinct_count:,}",
        *mean,
        _format_percent(sum(score <= 2 for score in scores), len(reviews)),
    ]


def _delivery_figures(orders):
    columns = (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    deliveries = [
        times
        for order in orders
        if None not in (times := [order[column] for column in columns])[:2]
    ]
    if not deliveries:
        return []
    seconds = sum(
        (delivered - purchased) // timedelta(seconds=1)
        for purchased, delivered, _ in deliveries
    )
    late_count = sum(
        estimated is not None and delivered > estimated
        for _, delivered, estimated in deliveries
    )
    return [
        f"{len(deliveries):,}",
        _format_number(Fraction(seconds, 86400 * len(deliveries))),
        _format_percent(late_count, len(deliveries)),
    ]


def brief_figures(market):
    """Return the expected figures for the analysis brief's bullets, as one list per section."""
    orders = placed_orders(market)
    payment_totals = defaultdict(int)
    for payment in market["payments"]:
        payment_totals[payment["order_id"]] += payment["payment_value"] or 0
    demand = Counter(order["month"] for order in orders if order["month"])
    states = Counter(order["state"] for order in orders if order["state"] is not None)
    date_range = (
        [f"{month_date(min(demand))}|{month_date(max(demand))}"] if demand else []
    )
    return [
        [
            *_overview_figures(
                len(orders), sum(payment_totals[order["order_id"]] for order in orders)
            ),
            *date_range,
            "2018-06-01|2018-08-31",
        ],
        _recent_revenue_figures(
            (order["month"], payment_totals[order["order_id"]]) for order in orders
        ),
        _forecast_figures(demand),
        _top_five_figures(sold_items(market), "category", "amount"),
        _top_five_figures(market["payments"], "payment_type", "payment_value"),
        _review_figures(market["reviews"]),
        _delivery_figures(orders),
        [
            f"{state}|{states[state]:,}"
            for state in sorted(states, key=lambda state: (-states[state], state))[:5]
        ],
        ["", "", ""],
    ]


def seller_figures(market):
    """Return the expected figures for each seller's brief, as one list per section."""
    items_by_seller = defaultdict(list)
    for item in sold_items(market):
        if item["order"]:
            items_by_seller[item["seller_id"]].append(item)
    return {
        seller: [
            _overview_figures(
                len({item["order_id"] for item in items}),
                sum(item["amount"] for item in items),
            ),
            _recent_revenue_figures(
                (item["order"]["month"], item["amount"]) for item in items
            ),
            _top_five_figures(items, "category", "amount"),
        ]
        for seller, items in items_by_seller.items()
    }


def enumerate_bullets(sections):
    return [
        (s, n, figures)
        for s, lines in enumerate(sections, start=1)
        for n, figures in enumerate(lines, start=1)
    ]


def split_market_by_state(market):
    """Return one marketplace per state, with orders and their child tables filtered to that state."""
    order_ids = defaultdict(set)
    for order in placed_orders(market):
        order_ids[order["state"]].add(order["order_id"])
    fact_tables = ("orders", "order_items", "payments", "reviews")
    return {
        state: {
            **market,
            **{
                name: [row for row in market[name] if row["order_id"] in ids]
                for name in fact_tables
            },
        }
        for state, ids in order_ids.items()
        if state is not None
    }


def rule_evidence(text):
    """Extract the evidence for each of the five rules from an archived brief."""
    lines = re.split(r"\r\n|\r|\n", text or "")
    sections = {}
    for section in EVIDENCE_SECTIONS:
        title = SECTION_TITLES[section]
        rest = (
            [line for line in lines[lines.index(title) :] if line != title]
            if title in lines
            else []
        )
        sections[section] = [
            line.removeprefix("- ")
            for line in takewhile(lambda line: line[:2] == "- ", rest)
        ]
    evidence = [
        [line for line in sections["forecast"] if line.endswith("orders")]
        or ["the next-quarter forecast"],
        sections["categories"][:3],
        sections["delivery"] + sections["satisfaction"],
        sections["payments"][:2],
        sections["states"][:3],
    ]
    return ["; ".join(bullets) for bullets in evidence]


def read_json_lines(folder):
    """Read all records from the JSON Lines files in a folder."""
    return [
        json.loads(line)
        for path in sorted(folder.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def csv_verdict(content):
    """Return (verdict, first malformed record number, accepted count). A sentinel line detects an unclosed quote."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}") + "\nthe end"
    *records, last_record = filter(None, csv.reader(io.StringIO(text, newline="")))
    for record_no, record in enumerate(records):
        if len(record) > len(records[0]):
            return "too_many_fields", record_no, 0
    if last_record != ["the end"]:
        return "unclosed_quote", len(records), 0
    return ("ok", None, len(records) - 1) if records else ("empty", None, 0)
