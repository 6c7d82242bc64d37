"""Small marketplace datasets for tests. All rows, comments, briefs and model responses are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feirascope.operators.briefs import SECTION_TITLES
from feirascope.sources import schemas

TABLES = (
    *schemas.BUSINESS_TABLES,
    schemas.CSV_FILES,
    schemas.STORED_BRIEFS,
    schemas.MODEL_RESPONSES,
)

_ARROW_TYPES = {
    schemas.TEXT: pa.string(),
    schemas.INTEGER: pa.int32(),
    "BIGINT": pa.int64(),
    schemas.MONEY: pa.decimal128(18, 2),
    schemas.REAL: pa.float64(),
    schemas.TIME: pa.timestamp("us"),
}
_VALUE_PARSERS = {schemas.MONEY: Decimal, schemas.TIME: datetime.fromisoformat}


def make_arrow_table(table, rows):
    """Build an Arrow table from rows. Timestamps and decimals may be strings, and trailing nulls may be omitted."""
    columns = {}
    for i, (name, data_type) in enumerate(table.columns.items()):
        values = [row[i] if i < len(row) else None for row in rows]
        if data_type in _VALUE_PARSERS:
            values = [
                None if value is None else _VALUE_PARSERS[data_type](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write(folder, tables, only_given=False):
    """Write a marketplace dataset as Parquet. Missing tables are written empty, or skipped if `only_given` is set."""
    Path(folder).mkdir(exist_ok=True)
    for table in TABLES:
        if table.name in tables or not only_given:
            pq.write_table(
                make_arrow_table(table, tables.get(table.name, [])),
                f"{folder}/{table.stored_name}.parquet",
            )
    return str(folder)


def read(folder):
    """Read each table in `folder` as a list of dicts, keyed by table name."""
    return {
        table.name: pq.read_table(f"{folder}/{table.stored_name}.parquet").to_pylist()
        for table in TABLES
    }


def make_reply_body(content, **extra_fields):
    """Build a chat completion response body. Non-string `content` is serialized as JSON."""
    text = content if isinstance(content, str) else json.dumps(content)
    return json.dumps(
        {
            **extra_fields,
            "choices": [{"message": {"role": "assistant", "content": text}}],
        }
    )


def make_recommendations(count):
    return [
        {"action": f"act {n}", "rationale": f"because {n}", "priority": "low"}
        for n in range(1, count + 1)
    ]


COMMENTS = (
    "chegou bem, gostei",
    'disse "amanhã" e não veio',
    "primeira linha\nsegunda linha",
    "uma\r\n\r\nduas\rtrês",
    "barra no fim \\",
    '\\"escapado\\" ,',
    "  com espaços  ",
    " ",
    "NÃO GOSTEI 😡",
    '"',
    "#1 da loja",
    "muito, " * 3000,
)


def make_edge_case_market(seed=11):
    """Generate a marketplace dataset with many nulls, duplicates, ties, orphan records and hot keys."""
    rng = random.Random(seed)
    tables = _make_business_tables(rng)
    return {
        **tables,
        "csv_files": _make_csv_exports(
            rng, _make_business_tables(rng, first_order=150)
        ),
        **_make_brief_archive(rng),
    }


def _make_business_tables(rng, first_order=0):
    def maybe_null(value, null_rate=0.12):
        return None if rng.random() < null_rate else value

    def make_key(prefix, count, start=0):
        """Generate a foreign key. About a third are the same hot key, and some have no parent row."""
        return f"{prefix}{start + (3 if rng.random() < 1 / 3 else rng.randrange(count + count // 10 + 1))}"

    def make_amount():
        return maybe_null(
            Decimal(rng.choice([0, -300, 1000, 1000, 2550, 123456789])) / 100
        )

    def make_timestamp(start=datetime(2016, 10, 1), days=760):
        return start + timedelta(
            days=rng.randrange(days), minutes=rng.choice([0, 0, 30, 600, 1439])
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 20

    def make_order(n):
        # The RR customer only orders long before the cutoff, and the AP customer only after it.
        purchased_at = {
            1: make_timestamp(days=200),
            2: make_timestamp(datetime(2018, 7, 1), 100),
        }.get(n % 40) or make_timestamp()
        event_times = [
            purchased_at + timedelta(hours=rng.randrange(-30, 200 * step))
            for step in (1, 2, 3)
        ]
        estimated_delivery = rng.choice(
            [
                event_times[2],
                (purchased_at + timedelta(days=14)).replace(hour=0, minute=0),
            ]
        )
        status = rng.choice(
            ["delivered"] * 5
            + ["canceled", "unavailable", "shipped", "DELIVERED", " canceled", None]
        )
        customer_id = f"c{n % 40}" if n % 40 in (1, 2) else make_key("c", 80, start=3)
        return (
            f"o{n}",
            customer_id,
            status,
            *map(maybe_null, [purchased_at, *event_times, estimated_delivery]),
        )

    zip_prefixes = ["01001", "01002", "20000", "99999"]
    cities = ["são paulo", "sao paulo", "SAO PAULO", "zé doca"]
    states = ["SP", "SP", "RJ", "sp", "unknown", "all", "Z/=%"]
    categories = [
        "mesa",
        "cama",
        "banho",
        "MESA",
        " mesa",
        "sofá",
        "unknown",
        "all",
        "jardim",
    ]

    def make_address():
        return (
            maybe_null(rng.choice([*zip_prefixes, "55555"])),
            maybe_null(rng.choice(cities)),
            maybe_null(rng.choice(states)),
        )

    def make_coordinates():
        lat, lng = rng.choice(
            [
                (-23.5, -46.6),
                (-22.9, -43.2),
                (0.0, 0.0),
                (90.0, 179.0),
                (float("nan"), 1.0),
            ]
        )
        return maybe_null(lat + rng.randrange(3) / 8), maybe_null(
            lng + rng.randrange(3)
        )

    def make_review():
        texts = (maybe_null(rng.choice(COMMENTS), 0.5) for _ in range(2))
        score = maybe_null(rng.choice([0, 1, 2, 3, 4, 5, 5, 10]))
        return (
            make_key("r", 150),
            make_key("o", 300, first_order),
            score,
            *texts,
            maybe_null(make_timestamp()),
            maybe_null(make_timestamp()),
        )

    def make_item(n):
        return (
            make_key("o", 300, first_order),
            n,
            make_key("p", 25),
            make_key("s", 12),
            maybe_null(make_timestamp()),
            make_amount(),
            make_amount(),
        )

    def make_payment(n):
        payment_type = rng.choice(
            [
                "credit_card",
                "boleto",
                "voucher",
                "debit_card",
                "not_defined",
                "BOLETO",
                "pix",
            ]
        )
        return (
            make_key("o", 300, first_order),
            n,
            maybe_null(payment_type),
            maybe_null(rng.randrange(4)),
            make_amount(),
        )

    customers = [(f"c{n}", make_key("u", 40), *make_address()) for n in range(3, 83)]
    geolocation = [
        (rng.choice(zip_prefixes[:3]), *make_coordinates(), *make_address()[1:])
        for _ in range(120)
    ]
    return {
        "orders": [make_order(n) for n in range(first_order, first_order + 300)],
        "order_items": add_duplicates([make_item(n) for n in range(1, 600)]),
        "payments": add_duplicates([make_payment(n) for n in range(1, 500)]),
        "reviews": add_duplicates([make_review() for _ in range(250)]),
        "customers": [
            ("c1", "u1", "01001", None, "RR"),
            ("c2", "u2", None, None, "AP"),
            *customers,
        ],
        "products": [
            (
                f"p{n}",
                maybe_null(rng.choice(categories)),
                *(maybe_null(n) for _ in range(7)),
            )
            for n in range(25)
        ],
        "sellers": [(f"s{n}", *make_address()) for n in [*range(12), 50]],
        "geolocation": add_duplicates([*geolocation, ("99999", 91.0, 0.0)]),
        "category_translation": [
            ("mesa", "table"),
            ("cama", "home"),
            ("banho", "home"),
            ("sofá", None),
            ("x", "y"),
        ],
    }


def _make_csv_exports(rng, tables):
    """Serialize the tables as CSV files covering every format variation the loaders must handle."""
    # Deliberately corrupted cells.
    corrupt_values = [
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "null",
        "NULL",
        "None",
        "none",
        " NA",
        "2018-02-30",
        "2018",
        "4,5",
        "1d",
    ]

    def format_cell(value):
        if value is None or rng.random() < 0.04:
            return rng.choice(corrupt_values)
        if isinstance(value, int) and rng.random() < 0.3:
            return f"{value}.{rng.choice('0005')}"
        return str(value).removesuffix(rng.choice(["", " 00:00:00"]))

    contents = [
        ("orders", None),
        ("orders", ""),
        ("payments", "order_id\r\n"),
        ("Orders", "a\n1"),
        ("coupons", None),
    ]
    for table in schemas.BUSINESS_TABLES:
        for _ in range(30 if table is schemas.ORDERS else 5):
            header = [name for name in [*table.columns, "batch"] if rng.random() < 0.93]
            rng.shuffle(header)
            buffer = io.StringIO(newline="")
            line_ending = rng.choice(["\n", "\r\n"])
            writer = csv.writer(
                buffer,
                lineterminator=line_ending,
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            buffer.write(
                rng.choice(
                    ["", "\N{BYTE ORDER MARK}", "\N{BYTE ORDER MARK}" + line_ending]
                )
            )
            writer.writerow(header)
            for row in (
                rng.choices(tables[table.name], k=20) + tables[table.name][:1] * 10
            ):
                values = dict(zip(table.columns, row, strict=False))
                values["order_status"] = rng.choice(
                    [values.get("order_status")] * 4 + ["shipped"]
                )
                fields = [format_cell(values.get(name)) for name in header]
                writer.writerow(
                    rng.choice([fields] * 12 + [fields[:-1], [*fields, ""], []])
                )
            contents.append(
                (
                    table.name,
                    buffer.getvalue().removesuffix(rng.choice(["", line_ending])),
                )
            )
    rng.shuffle(contents)
    files = [
        (n, name, datetime(2018, 9, rng.randint(1, 9)), text)
        for n, (name, text) in enumerate(contents)
    ]
    return files + rng.sample(files, 12)


def _make_brief_archive(rng):
    titles = list(SECTION_TITLES.values())
    bullets = [
        "- 2018-06: 1,200 orders",
        "- orders",
        "- ",
        "- BRL 1,200.50 at 9.5% ",
        "- 7 orders ",
    ]
    bullets += ["- one\N{LINE SEPARATOR}line of orders"]
    noise_lines = [
        "",
        "-tight",
        "* 3 orders",
        titles[3] + " ",
        titles[2].upper(),
        "See " + titles[4],
    ]

    def make_brief():
        lines = ["Heading"] * rng.randrange(2)
        for title in rng.choices(titles, k=10):
            lines += [
                title,
                *rng.choices(
                    [*bullets * 4, *noise_lines, title, title], k=rng.randrange(7)
                ),
            ]
        return "".join(line + rng.choice(["\n", "\n", "\r\n", "\r"]) for line in lines)[
            : -rng.randint(1, 3)
        ]

    def make_recommendation():
        texts = [
            "Cut 1,200.50 or 1200.50",
            "\N{NO-BREAK SPACE}Grow 9.5%, by 200.\N{EM SPACE}\n",
            'say "1..2"',
        ] * 6
        edge_cases = [
            "",
            " \N{NO-BREAK SPACE}",
            None,
            7,
            2.5,
            True,
            [1, "a"],
            {"z": 1, "a": [2.0]},
        ]
        fields = {
            "action": rng.choice(texts + edge_cases),
            rng.choice(["rationale"] * 15 + ["Rationale"]): rng.choice(
                texts + edge_cases
            ),
            rng.choice(["priority"] * 4 + ["other"]): rng.choice(
                [" HIGH ", "low", "URGÊNTE", *edge_cases]
            ),
        }
        return rng.choice([fields] * 16 + [None, 3, [fields], json.dumps(fields)])

    def make_body():
        recommendations = [
            make_recommendation() for _ in range(rng.choice([0, 2, 3, 4, 5, 7]))
        ]
        payloads = [recommendations, {"recommendations": recommendations}] * 6
        payloads += [
            {"advice": recommendations},
            {"recommendations": json.dumps(recommendations)},
        ]
        wrappers = ["%s"] * 8 + [
            "```json\n%s\n```",
            " ```\n%s```\N{NO-BREAK SPACE}",
            "```json %s",
        ]
        wrappers += ["```JSON\n%s```", "So: %s", "%s Done."]
        text = rng.choice(wrappers) % json.dumps(
            rng.choice(payloads), indent=rng.choice([None, 2])
        )
        valid_body = make_reply_body(
            text, **rng.choice([{"model": "served"}, {"model": None}, {"model": 4}, {}])
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            valid_body[:-9],
            valid_body + "]",
            f"[{valid_body}]",
            valid_body.replace("choices", "Choices"),
        ]
        return rng.choice(
            [valid_body] * 30
            + malformed_bodies
            + ['{"choices": []}', '{"choices": [{"message": {"content": [1]}}]}']
        )

    briefs = [
        (
            n,
            None,
            datetime(2018, rng.randint(1, 3), 1),
            rng.choice(["small", "Small"]),
            make_brief() if n % 9 else None,
        )
        for n in range(80)
    ]
    responses = [
        (
            n,
            attempt,
            None,
            rng.choice([200] * 12 + [None, 302, 399, 400, 429, 429, 599, 600]),
            make_body(),
        )
        for n in range(5, 90)
        for attempt in (0, 1, 2, 3)
        if rng.random() < (0.8 if attempt in (1, 2) else 0.2)
    ]
    return {
        "stored_briefs": briefs,
        "model_responses": responses + rng.sample(responses, 30),
    }
