"""DuckDB SQL equivalents of the jobs in `ingestion`."""

from feirascope.plans.shared_sql import PURCHASE_MONTH
from feirascope.sources import schemas
from feirascope.sources.schemas import ORDERS, PAYMENTS, Table

_RECORDS = r"""(
    WITH files AS (
        SELECT DISTINCT file_id, table_name, exported_at, [
            [
                IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            FOR record IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS lines
        FROM csv_files
    )
    SELECT file_id, table_name, exported_at, lines[1] AS header,
        unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
    FROM files
)"""
_SPELLINGS = {
    schemas.TIME: r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    schemas.INTEGER: r"[+-]?\d+(\.0*)?",
    schemas.MONEY: r"[+-]?[\d.]+",
    schemas.REAL: r"[+-]?[\d.]+([eE][+-]?\d+)?",
}
_OLDEST_FIRST = "exported_at, file_id, record_no"
_NEWEST_FIRST = "exported_at DESC, file_id DESC, record_no DESC"


def exported_rows_sql(table: Table) -> str:
    """Build a subquery that casts the parseable records in a table's exports to its schema."""

    def cast_column(column: str, data_type: str) -> str:
        field_sql = f"fields[list_position(header, '{column}')]"
        if data_type == schemas.TEXT:
            return f"IF({field_sql} IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null', 'NULL', 'None'), NULL, {field_sql}) AS {column}"
        cast_sql = f"try_cast({field_sql} AS {data_type.removesuffix('_NTZ')})"
        return f"IF(regexp_full_match({field_sql}, '{_SPELLINGS[data_type]}'), {cast_sql}, NULL) AS {column}"

    return f"""(
        SELECT {_OLDEST_FIRST}, {", ".join(cast_column(column, data_type) for column, data_type in table.columns.items())}
        FROM {_RECORDS} WHERE table_name = '{table.name}' AND len(fields) <= len(header)
    )"""


def _load_report_sql(table: Table) -> str:
    return f"""
    SELECT '{table.name}' AS table_name,
        (SELECT count(DISTINCT file_id) FROM csv_files f WHERE f.table_name = '{table.name}') AS files,
        count(*) AS loaded_rows,
        (SELECT count(*) FROM {_RECORDS} r WHERE r.table_name = '{table.name}' AND len(fields) > len(header))
            AS rejected_rows,
        {" + ".join(f"count(*) - count({column})" for column in table.columns)} AS null_cells
    FROM {exported_rows_sql(table)}"""


def _merge_report_sql(table: Table) -> str:
    columns = ", ".join(table.columns)
    key_columns = ", ".join(table.identity)
    updated_count_sql = (
        "(SELECT count(*) FROM (FROM latest EXCEPT FROM stored)) - inserted"
        if table.key
        else "0"
    )
    return f"""(
        WITH stored AS (SELECT {columns} FROM {table.stored_name}), latest AS (
            SELECT {columns} FROM {exported_rows_sql(table)}
            WHERE {" AND ".join(f"{column} IS NOT NULL" for column in table.identity)}
            QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {_NEWEST_FIRST}) = 1
        )
        SELECT '{table.name}' AS table_name, (SELECT count(*) FROM stored) - ({updated_count_sql}) AS unchanged_rows,
            {updated_count_sql} AS updated_rows, inserted AS inserted_rows
        FROM (SELECT count(*) AS inserted FROM latest ANTI JOIN stored USING ({key_columns}))
    )"""


def monthly_series(orders: str, payments: str) -> str:
    """Build a subquery that aggregates `orders` and `payments` into order count and revenue per purchase month."""
    return f"""(
        SELECT {PURCHASE_MONTH} AS month, count(DISTINCT order_id) AS order_count,
            coalesce(sum(payment_value), 0) AS revenue
        FROM {orders} LEFT JOIN {payments} USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
    )"""


LATEST_EXPORTED_ORDERS = f"""(
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions FROM {exported_rows_sql(ORDERS)} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_NEWEST_FIRST}) = 1
)"""

LOAD_ALL_TABLES = " UNION ALL ".join(map(_load_report_sql, schemas.BUSINESS_TABLES))

MERGE_EXPORTS = " UNION ALL ".join(map(_merge_report_sql, schemas.BUSINESS_TABLES))

LOAD_ORDERS_CSV = (
    f"SELECT * EXCLUDE (exported_at, record_no) FROM {exported_rows_sql(ORDERS)}"
)

LOAD_REVIEWS_CSV = f"SELECT * EXCLUDE (exported_at, record_no) FROM {exported_rows_sql(schemas.REVIEWS)}"

LOAD_ADDRESSES_CSV = f"""
SELECT zip_code_prefix, count(*) FILTER (kind = 'c') AS customer_rows, count(*) FILTER (kind = 's') AS seller_rows,
    count(*) FILTER (kind = 'g') AS geolocation_rows
FROM (
    SELECT customer_zip_code_prefix AS zip_code_prefix, 'c' AS kind FROM {exported_rows_sql(schemas.CUSTOMERS)}
    UNION ALL SELECT seller_zip_code_prefix, 's' FROM {exported_rows_sql(schemas.SELLERS)}
    UNION ALL SELECT geolocation_zip_code_prefix, 'g' FROM {exported_rows_sql(schemas.GEOLOCATION)}
)
WHERE zip_code_prefix IS NOT NULL GROUP BY zip_code_prefix
"""

UPSERT_ORDERS = f"""
WITH latest AS (
    SELECT {", ".join(ORDERS.columns)} FROM {LATEST_EXPORTED_ORDERS}
), different AS (
    FROM latest EXCEPT FROM market_orders
)
SELECT *, IF(order_id IN (SELECT order_id FROM market_orders), 'updated', 'inserted') AS outcome FROM different
UNION ALL
SELECT *, 'unchanged' FROM market_orders WHERE order_id NOT IN (SELECT order_id FROM different)
"""

APPEND_NEW_PAYMENTS = f"""
SELECT {", ".join(PAYMENTS.columns)}, file_id
FROM {exported_rows_sql(PAYMENTS)} ANTI JOIN order_payments USING (order_id, payment_sequential)
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY {_OLDEST_FIRST}) = 1
UNION ALL
SELECT *, NULL FROM order_payments
"""

ORDER_STATUS_HISTORY = f"""
WITH starts AS (
    FROM {exported_rows_sql(ORDERS)} WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY {_OLDEST_FIRST})
)
SELECT order_id, CAST(row_number() OVER history AS INTEGER) AS period_no, order_status, exported_at AS valid_from,
    lead(exported_at) OVER history AS valid_to, lead(exported_at) OVER history IS NULL AS is_current
FROM starts WINDOW history AS (PARTITION BY order_id ORDER BY {_OLDEST_FIRST})
"""

REFRESH_MONTHLY_SERIES = f"""
SELECT month, coalesce(b.order_count, 0) AS order_count_before, coalesce(b.revenue, 0) AS revenue_before,
    coalesce(a.order_count, 0) AS order_count, coalesce(a.revenue, 0) AS revenue,
    a.order_count IS DISTINCT FROM b.order_count OR a.revenue IS DISTINCT FROM b.revenue AS changed
FROM {monthly_series("market_orders", "order_payments")} b
FULL JOIN {monthly_series(f"({UPSERT_ORDERS})", f"({APPEND_NEW_PAYMENTS})")} a USING (month)
"""
