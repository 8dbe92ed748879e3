"""Small sample extracts for tests. All names, addresses and phone numbers are fictional."""

import random
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.extracts import SCHEMAS, STAFF_RECORD_SCHEMAS

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "array<string>": pa.list_(pa.string()),
}


def write_extracts(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every extract as Parquet. Omitted tables are written empty, and short rows are padded with nulls."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in (SCHEMAS | STAFF_RECORD_SCHEMAS).items():
        columns = map(str.split, re.split(r",\s", ddl))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        rows = [dict(zip_longest(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_small_company() -> Tables:
    """Build a valid dataset of seven employees, three customers and four orders for hand-computed test cases."""
    recorded_at = datetime(2012, 6, 1)
    assignments = [(1, 1), (2, 1), (2, 12), (3, 5), (4, 3), (5, 3), (6, 12), (7, 3)]
    quotas = [
        (4, (2012, 1), 500),
        (4, (2012, 4), 500),
        (4, (2015, 1), 700),
        (5, (2012, 1), 300),
    ]
    orders = [
        (9001, 101, None, True, Decimal("100.0050")),
        (9002, 101, 4, False, Decimal("10.0040")),
        (9003, 102, 4, False, Decimal("20.0040")),
        (9004, 103, None, True, Decimal(5)),
    ]
    order_lines = [
        (9001, 10, 1),
        (9001, 11, 2),
        (9001, 12, 5),
        (9002, 11, 1),
        (9003, 10, 1),
        (9004, 11, 1),
    ]
    return {
        "department": [
            (1, "Engineering"),
            (3, "Sales"),
            (5, "Purchasing"),
            (12, "Quality"),
            (16, "Executive"),
        ],
        "employee": [
            (1, "Engineering Manager", date(2008, 1, 15), "F", "M"),
            (2, "Technician", date(2009, 3, 1), "M", "S"),
            (3, "Buyer", date(2009, 6, 30), "F", "S"),
            (4, "Sales Manager", date(2010, 2, 10), "M", "M"),
            (5, "Sales Representative", date(2011, 5, 31), "F", "S"),
            (6, "Technician", date(2011, 7, 1), "M", "M"),
            (7, "Regional manager", date(2011, 9, 1), "F", "S"),
        ],
        "employee_department_history": [
            (*assignment, date(2011, 1, 1), None, recorded_at)
            for assignment in assignments
        ],
        "person": [
            (1, "Ada", "Stone"),
            (2, "Ben", "Reed"),
            (3, "Cy", "Moss"),
            (4, "Dee", "Park"),
            (5, "Eli", "Shaw"),
            (6, "Fay", "Lund"),
            (7, "Kit", "Wren"),
            (101, "Gus", "Hale", ["gus@example.com"], ["555-0101"]),
            (102, "Ivy", None, ["ivy@example.com"], ["555-0102"]),
            (103, "Jo", "Kent", ["jo@example.com"], []),
        ],
        "business_entity_address": [(101, 1), (101, 2), (102, 3), (103, 4)],
        "sales_person": [
            (4, Decimal("0.0150"), Decimal("1000.0050")),
            (5, Decimal("0.0120"), Decimal(0)),
        ],
        "sales_person_quota_history": [
            (seller_id, datetime(*year_month, 1), Decimal(amount), recorded_at)
            for seller_id, year_month, amount in quotas
        ],
        "sales_customer": [(101, 1, "AC101"), (102, 2, "AC102"), (103, 1, "AC103")],
        "sales_order_header": [
            (*order, datetime(2012, 2, 1), None, None, None, recorded_at)
            for order in orders
        ],
        "sales_order_detail": [(*line, None, recorded_at) for line in order_lines],
        "product": [
            (10, "Road Bike", Decimal(60), Decimal("99.9950"), 1),
            (11, "Helmet", Decimal(8), Decimal(20), 2),
            (12, "Bolt", Decimal("0.10"), Decimal("0.25"), None),
        ],
        "product_subcategory": [
            (1, "Road", 1, "Bikes"),
            (2, "Helmets", 2, "Accessories"),
        ],
    }


def generate_dirty_company(seed: int) -> Tables:
    """Generate random extracts with every data quality issue the sources allow.

    IDs include negative, zero and 64-bit values, and foreign keys are often orphaned. Strings may be padded,
    overlong or non-ASCII. The data also has duplicate rows, overlapping periods, cycles in the reporting
    hierarchy and boundary dates.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_replace(value, replacement=None, probability=0.1):
        return replacement if rng.random() < probability else value

    def random_text(*base_values: str, width: int = 50) -> str | None:
        edge_cases = [
            None,
            "",
            " ",
            "x" * width + "  ",
            "y" * (width + 1),
            "z" * width + "\t",
            "😀" * width,
            "[É]" * width,
        ]
        value = choice(base_values)
        return maybe_replace(
            choice([value, value, value.upper(), value + "  "]),
            choice(edge_cases),
            probability=0.12,
        )

    def random_amount() -> Decimal | None:
        edge_cases = [
            None,
            Decimal(0),
            Decimal("-0.0050"),
            Decimal("99.9950"),
            Decimal(-300),
            Decimal("123456789012.3449"),
        ]
        return maybe_replace(
            Decimal(rng.randrange(4_000_000)).scaleb(-4),
            choice(edge_cases),
            probability=0.2,
        )

    def random_date() -> date:
        boundary_dates = [
            date(2009, 12, 31),
            date(2010, 1, 1),
            date(2012, 2, 29),
            date(2013, 11, 30),
            date(2014, 1, 1),
        ]
        boundary_dates += [
            date(2014, 12, 31),
            date(2015, 1, 1),
            date(2011, 12, 30),
            date(1969, 12, 28),
            date(2016, 1, 1),
        ]
        return maybe_replace(
            date(2012, 10, 1) + timedelta(days=rng.randrange(900)),
            choice(boundary_dates),
            probability=0.15,
        )

    def random_timestamp() -> datetime:
        return datetime.combine(
            random_date(), choice([time(0), time(0), time(9, 30), time.max])
        )

    def add_jitter(timestamp: datetime) -> datetime:
        tick = timedelta(microseconds=1)
        week = timedelta(days=7)
        return timestamp + choice(
            [
                tick,
                tick,
                tick,
                tick,
                week,
                week + tick,
                -week,
                -week - tick,
                20 * week,
                -60 * week,
            ]
        )

    def random_contacts(*base_values: str) -> list[str | None] | None:
        return maybe_replace(
            [random_text(*base_values)],
            choice([None, [], [None], [base_values[0]] * 2, list(base_values)]),
            probability=0.12,
        )

    def random_assignment() -> tuple:
        start = random_date()
        end = maybe_replace(
            start + timedelta(days=choice([-9, -1, 0, 5, 20, 90, 400])),
            choice([None, date.max]),
            probability=0.4,
        )
        return (
            maybe_replace(
                choice(employee_ids + [777]), employee_ids[3], probability=0.2
            ),
            choice(department_ids + [777]),
            start,
            end,
            random_timestamp(),
        )

    def random_order(order_id: int) -> tuple:
        order_date = random_timestamp()
        foreign_keys = maybe_replace(
            choice(customer_ids + [777]), customer_ids[0], 0.2
        ), maybe_replace(choice(seller_ids + [777]), probability=0.3)
        return (
            order_id,
            *foreign_keys,
            rng.random() < 0.7,
            random_amount(),
            order_date,
            random_amount(),
            random_amount(),
            None,
            add_jitter(order_date),
        )

    def random_order_line() -> tuple:
        order_id, *_, recorded_at = maybe_replace(choice(orders), orders[0])
        foreign_keys = maybe_replace(order_id, 777, 0.02), choice(product_ids + [777])
        return (
            *foreign_keys,
            choice([-1, 0, 1, 2, 40]),
            random_amount(),
            add_jitter(recorded_at),
        )

    def random_review(review_id: int) -> tuple:
        review_date = date(choice([2012, 2013, 2014]), choice([6, 12]), 15)
        rating = maybe_replace(rng.randint(1, 5), choice([None, 0, 9]))
        recorded_at = datetime(2015, choice([1, 2]), 1)
        return (
            review_id,
            choice(employee_ids + [777]),
            review_date,
            maybe_replace(choice(employee_ids[:9] + [777])),
            rating,
            recorded_at,
        )

    def random_training_attempt() -> tuple:
        start = maybe_replace(random_date(), date(2013, 6, 15))
        end = maybe_replace(start + timedelta(days=choice([-1, 0, 3, 60])))
        return (
            choice(employee_ids + [777]),
            random_text("Safety", " Safety", "Décor"),
            start,
            end,
            random_text("passed", "failed"),
            random_timestamp(),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 15)

    department_ids = [-13, 0, 1, 2, 3, 4, 5, 6, 27, 2**40]
    employee_ids = [-5, 0, *range(1, 70), 2**41]
    seller_ids = employee_ids[:30] + [888]
    customer_ids = [*range(1001, 1070), 2, -8, 2**42]
    product_ids = [-1, *range(1, 30), 2**43]
    titles = [
        "Buyer",
        " Buyer",
        "Buyer\t",
        "Senior Buyer",
        "Fitter",
        "Décor Stylist",
        "Site Manager",
        "Co-manager",
    ]
    orders = [random_order(5_000_000_000 + i) for i in range(500)]
    quota_keys = {
        (choice(seller_ids[:-4] + [777]), random_timestamp()) for _ in range(220)
    }
    quota_keys |= {
        (seller_id, quota_date.replace(hour=12))
        for seller_id, quota_date in rng.sample(sorted(quota_keys), 20)
    }
    return {
        "department": [
            (
                key,
                random_text("Lab [annex]", "Stores", "Yard", "Mill"),
                random_text("Supply", "Trade"),
            )
            for key in department_ids
        ],
        "employee": [
            (
                key,
                random_text(*titles),
                maybe_replace(random_date()),
                random_text("F", "m", width=1),
                random_text("S", "m", width=1),
            )
            + (
                maybe_replace(date(rng.randrange(1950, 2020), 12, 31)),
                maybe_replace(choice(employee_ids), choice([None, 777, key])),
            )
            + (
                maybe_replace(key % 3 == 0),
                maybe_replace(key % 90),
                maybe_replace(key % 70, 2**31 - 1),
                maybe_replace(key % 4 > 0),
            )
            for key in employee_ids
        ],
        "employee_department_history": add_duplicates(
            [random_assignment() for _ in range(230)]
        ),
        "person": [
            (
                key,
                random_text("Ann", "Bo", "Çé" * 13),
                random_text("Li", "Roe", "N" * 24),
            )
            + (
                random_contacts("a@example.com", "b@example.com"),
                random_contacts("555-0100", "555-0199"),
            )
            for key in sorted({*employee_ids, *customer_ids})
            if rng.random() < 0.95
        ],
        "business_entity_address": add_duplicates(
            [
                (choice(customer_ids + employee_ids[:9]), rng.randrange(200))
                for _ in range(170)
            ]
        ),
        "sales_person": [
            (
                key,
                maybe_replace(Decimal(rng.randrange(-20, 300)).scaleb(-4)),
                random_amount(),
                maybe_replace(key % 3),
            )
            for key in seller_ids
        ],
        "sales_person_quota_history": [
            (seller_id, quota_date, random_amount(), add_jitter(quota_date))
            for seller_id, quota_date in sorted(quota_keys)
        ],
        "sales_customer": [
            (key, maybe_replace(key % 3), random_text(f"ac{key}", width=40))
            for key in [*customer_ids, 1999]
        ],
        "sales_order_header": orders,
        "sales_order_detail": add_duplicates(
            [random_order_line() for _ in range(1200)]
        ),
        "product": [
            (
                key,
                random_text("Twine", "Torch", "T" * 70, width=100),
                random_amount(),
                random_amount(),
                maybe_replace(choice([1, 2, 3, 4, 5, 777])),
            )
            for key in product_ids
        ],
        "product_subcategory": [
            (key, random_text("Hoses", "Rugs"), key % 3, random_text("Garden", "Home"))
            for key in range(7)
        ],
        "performance_review": [random_review(review_id) for review_id in range(500)],
        "training_attendance": add_duplicates(
            [random_training_attempt() for _ in range(300)]
        ),
    }
