"""Schema definitions for the input tables."""

from dataclasses import dataclass, replace
from typing import Self

TEXT = "STRING"
INTEGER = "INT"
MONEY = "DECIMAL(18,2)"
REAL = "DOUBLE"
TIME = "TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Table:
    """A table definition. `name` is used in code and CSV exports; `stored_name` is its Parquet name.

    `key` is the primary key column, if any. Tables without one are event tables, which may contain
    duplicates, and `event` lists the columns that identify an event. `download` is the glob pattern
    for the table's file in a bulk CSV download.
    """

    name: str
    stored_name: str
    columns: dict[str, str]
    key: str | None = None
    event: tuple[str, ...] = ()
    download: str | None = None

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.key,) if self.key else self.event

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def narrowed(self, *columns: str) -> Self:
        """Return a copy of the definition with only the `identity` columns and the given columns."""
        return replace(
            self,
            columns={name: self.columns[name] for name in (*self.identity, *columns)},
        )


ORDERS = Table(
    "orders",
    "market_orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    key="order_id",
    download="*_orders_dataset.csv",
)
ORDER_ITEMS = Table(
    "order_items",
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY,
        "freight_value": MONEY,
    },
    event=("order_id", "order_item_id"),
    download="*_order_items_dataset.csv",
)
PAYMENTS = Table(
    "payments",
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
    event=("order_id", "payment_sequential"),
    download="*_order_payments_dataset.csv",
)
REVIEWS = Table(
    "reviews",
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    event=("review_id", "order_id"),
    download="*_order_reviews_dataset.csv",
)
CUSTOMERS = Table(
    "customers",
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    key="customer_id",
    download="*_customers_dataset.csv",
)
PRODUCTS = Table(
    "products",
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_length": INTEGER,
        "product_description_length": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": INTEGER,
        "product_length_cm": INTEGER,
        "product_height_cm": INTEGER,
        "product_width_cm": INTEGER,
    },
    key="product_id",
    download="*_products_dataset.csv",
)
SELLERS = Table(
    "sellers",
    "sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    key="seller_id",
    download="*_sellers_dataset.csv",
)
GEOLOCATION = Table(
    "geolocation",
    "geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": REAL,
        "geolocation_lng": REAL,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    event=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    download="*_geolocation_dataset.csv",
)
CATEGORY_TRANSLATION = Table(
    "category_translation",
    "category_translation",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    key="product_category_name",
    download="product_category_name_translation.csv",
)

CSV_FILES = Table(
    "csv_files",
    "csv_files",
    {"file_id": "BIGINT", "table_name": TEXT, "exported_at": TIME, "content": TEXT},
)
STORED_BRIEFS = Table(
    "stored_briefs",
    "stored_briefs",
    {
        "brief_id": "BIGINT",
        "segment": TEXT,
        "created_at": TIME,
        "requested_model": TEXT,
        "brief_text": TEXT,
    },
    key="brief_id",
)
MODEL_RESPONSES = Table(
    "model_responses",
    "model_responses",
    {
        "brief_id": "BIGINT",
        "attempt": INTEGER,
        "received_at": TIME,
        "status": INTEGER,
        "body": TEXT,
    },
)

# The nine core business tables. Only these are exported as CSV.
BUSINESS_TABLES = (
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
BUSINESS_TABLE_NAMES = tuple(sorted(table.name for table in BUSINESS_TABLES))


def get_table_by_name(name: str) -> Table:
    """Look up a business table by name, or raise `KeyError` listing the valid names."""
    for table in BUSINESS_TABLES:
        if table.name == name:
            return table
    raise KeyError(
        f"{name!r} is not a marketplace table; choose from {', '.join(BUSINESS_TABLE_NAMES)}"
    )
