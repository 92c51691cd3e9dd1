"""A small marketplace dataset of edge cases. All data, including the malformed strings, is synthetic.

Keys are skewed: one product, one seller and one customer each account for about a third of the references
to their table, and one order has many items. Payments, reviews and geolocation contain heavily duplicated rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.parquet import DROP_TABLES
from shelfcast.sources.schemas import TABLES

# The second drop has an orphan item, the third references an order from the second, and the last has no orders.
DROPS = [
    date(2018, 9, 1),
    date(2018, 10, 1),
    date(2018, 11, 1),
    date(2018, 12, 1),
    date(2019, 1, 1),
]
ACCEPTED_DROPS = [DROPS[0], DROPS[3]]

CITIES = [
    "são paulo",
    "\tRIO  claro\xa0",
    "vila d'ouro-sul km 12B",
    "ÁGUA 3RIOS",
    "nan",
    " None",
    "",
    None,
]
PREFIXES = ["01003", "1003", "123456", " 12", "", None]
STATUSES = ["delivered"] * 12 + [
    " Delivered ",
    "DELIVERED\t",
    "canceled",
    "Canceled",
    "shipped",
    "nan",
    None,
]
AMOUNTS = [
    "100.00",
    "500.00",
    "10.00",
    "60.00",
    "32.00",
    "0.01",
    "19.99",
    "0.00",
    "-5.00",
    "99999999.99",
    None,
]
MESSAGES = [
    'so, "good"',
    "a\\b\\",
    "two\r\nlines\n",
    "\r",
    " ok 👍 ",
    "nan",
    "NULL",
    '""',
    "",
    "long " * 3000,
    None,
]
RAW_AMOUNTS = [
    "149.90",
    " 7 ",
    "-0.005",
    "+1.005",
    "99999999.995",
    "12,50",
    "$ 19.90",
    "1e3",
    "NaN",
    ".5",
    "",
    None,
]
RAW_TIMESTAMPS = [
    "2018-02-30 10:00:00",
    "2018-09-13",
    "2018-09-13T15:31:26",
    " 2018-11-04 00:30:00 ",
    "soon",
    "",
    None,
]


def tables():
    """Generate the rows of the initial export and the monthly drops, keyed by table name."""
    choice = random.Random(7).choice
    categories = ["toys", "garden", "móveis", "books"]
    rows = {
        "category_translation": [
            *zip(categories, ["toys", "garden", "furniture", None]),
            ("unsold", "unsold"),
        ]
    }

    def random_measures(category):
        return [
            (
                None
                if category == "books" and i > 1
                else choice([0, 2, 3, 1000, 5001, None])
            )
            for i in range(7)
        ]

    raw_categories = categories * 4 + ["Toys", " garden", "", None]
    rows["products"] = [
        (f"p{i}", category, *random_measures(category))
        for i, category in enumerate(raw_categories)
    ]

    def random_address():
        return choice(PREFIXES), choice(CITIES), choice(["SP", " rj ", "", None])

    rows["customers"] = [
        (f"c{i}", choice([f"u{i}", " u0", None]), *random_address()) for i in range(30)
    ]
    rows["sellers"] = [(f"s{i}", *random_address()) for i in range(12)]
    points = [
        (
            choice(PREFIXES[:3]),
            choice([Decimal("-23.5"), None]),
            Decimal(0),
            choice(CITIES),
            "SP",
        )
        for _ in range(60)
    ]
    rows["geolocation"] = points + points[:1] * 30

    def skewed_key(table):
        return choice([rows[table][0], choice(rows[table]), choice(rows[table])])[0]

    def random_amount():
        return (text := choice(AMOUNTS)) and Decimal(text)

    def make_order(order_id, purchased_at):
        later_times = [
            purchased_at + timedelta(hours=choice([-1, 23, 168, 191, 192, 500]))
            for _ in range(4)
        ]
        times = [choice([time] * 9 + [None]) for time in (purchased_at, *later_times)]
        return order_id, skewed_key("customers"), choice(STATUSES), *times

    # The first order's purchase timestamp falls in a daylight saving time gap in the test time zone.
    dst_gap_ts = datetime(2017, 10, 15, 0, 30, 0, 123456)
    times = [
        datetime(2016, 6, 1) + timedelta(hours=max(choice(range(19700)) for _ in "ab"))
        for _ in range(700)
    ]
    rows["shop_orders"] = [
        (
            "big",
            "c1",
            "delivered",
            dst_gap_ts,
            None,
            None,
            dst_gap_ts + timedelta(days=7),
            None,
        )
    ]
    rows["shop_orders"] += [
        make_order(f"o{i}", time)
        for i, time in enumerate(times)
        if f"{time:%Y-%m}" != "2017-04"
    ]
    order_ids = [row[0] for row in rows["shop_orders"]]

    rows["order_items"] = [
        (
            order_id,
            item_id,
            skewed_key("products"),
            skewed_key("sellers"),
            choice([dst_gap_ts, None]),
            random_amount(),
            random_amount(),
        )
        for order_id in order_ids
        for item_id in range(1, 500 if order_id == "big" else choice([1, 2, 3, 4]))
    ]
    payments = [
        (
            order_id,
            sequence,
            choice(["voucher", " Credit_Card", "None", "", None]),
            choice([0, 1, 6, 7, None]),
            random_amount(),
        )
        for order_id in order_ids
        for sequence in choice([(1,), (1,), (1, 2), (2,), ()])
    ]
    rows["order_payments"] = (
        payments + payments[5:40] + [row for row in payments if row[1] == 1][-3:] * 100
    )
    answer_times = [dst_gap_ts, dst_gap_ts + timedelta(days=1), None]
    reviews = [
        (
            f"r{choice(range(300))}",
            choice(order_ids),
            choice([*range(7), None]),
            choice(MESSAGES),
            choice(MESSAGES),
            None,
            answered_at,
        )
        for answered_at in answer_times * 130
    ]
    rows["order_reviews"] = (
        reviews + [("r-copied", order_ids[1], 5, None, "again", dst_gap_ts, None)] * 200
    )

    # Line numbers decrease between drops, so they cannot determine arrival order on their own.
    rows |= {name: [] for name in DROP_TABLES.values()}
    for drop_index, month in enumerate(DROPS):
        line_numbers = count(100_000 - 10_000 * drop_index)

        def append_row(table, *values):
            rows[table].append((next(line_numbers), month, *values))

        drop_order_ids = (
            [f"n{choice(range(90))}" for _ in range(50)] + order_ids[:3]
            if month != DROPS[-1]
            else []
        )
        for order_id in drop_order_ids:
            order = make_order(
                order_id,
                datetime(month.year, month.month, 9)
                - timedelta(days=choice([0, 0, 0, 70])),
            )
            append_row(
                "monthly_orders",
                *order[:3],
                *[
                    choice([time and str(time)] * 30 + RAW_TIMESTAMPS)
                    for time in order[3:]
                ],
            )
        for order_id in drop_order_ids + ["big"] * 25:
            item = (
                choice([1, 2, 3, 600]),
                skewed_key("products"),
                skewed_key("sellers"),
                choice(RAW_TIMESTAMPS),
            )
            append_row(
                "monthly_order_items",
                order_id,
                *item,
                choice(RAW_AMOUNTS),
                choice(RAW_AMOUNTS),
            )
            payment = (
                choice([1, 2]),
                choice([" Voucher", None]),
                choice(["3", "3.0", "2.999", "3x", None]),
            )
            append_row(
                "monthly_order_payments", order_id, *payment, choice(RAW_AMOUNTS)
            )
        if month in DROPS[:2]:
            append_row(
                "monthly_orders",
                f"only-in-{month}",
                "c2",
                "delivered",
                *["2018-08-30 10:00:00"] * 5,
            )
        if referenced_order_id := {
            DROPS[1]: "early",
            DROPS[2]: f"only-in-{DROPS[1]}",
            DROPS[3]: f"only-in-{DROPS[0]}",
        }.get(month):
            append_row(
                "monthly_order_items",
                referenced_order_id,
                1,
                "p1",
                "s1",
                None,
                "10.00",
                "1.00",
            )
        if month == DROPS[3]:
            append_row(
                "monthly_orders",
                "early",
                "c2",
                "delivered",
                *["2018-10-02 10:00:00"] * 5,
            )
    return rows


def with_broken_references(rows):
    """Add rows with null and orphan foreign keys, covering every relationship in the initial export."""
    time = datetime(2018, 1, 5)
    price = Decimal("9.90")
    foreign_keys = [
        ("big", None, "s1"),
        ("big", "ghost", "s1"),
        ("big", "p1", None),
        ("big", "p1", "ghost"),
    ]
    foreign_keys += [
        (order_id, "p1", "s1") for order_id in ("ghost", "of-None", "of-ghost")
    ]
    invalid_rows = {
        "shop_orders": [
            (f"of-{customer_id}", customer_id, "delivered", *[time] * 5)
            for customer_id in (None, "ghost")
        ],
        "order_items": [
            (order_id, 900 + i, *ids, None, price, price)
            for i, (order_id, *ids) in enumerate(foreign_keys)
        ],
        "order_payments": [("ghost", 1, "voucher", 1, price)],
        "order_reviews": [
            (f"x{i}", None if i else "ghost", 3, None, None, time, time)
            for i in range(200)
        ],
    }
    return {name: table + invalid_rows.get(name, []) for name, table in rows.items()}


def with_purchases_between(rows, first_month, last_month):
    """Filter the initial export's orders to an inclusive range of purchase months, given as 'YYYY-MM'."""
    orders = [
        order
        for order in rows["shop_orders"]
        if order[3] and first_month <= f"{order[3]:%Y-%m}" <= last_month
    ]
    return {**rows, "shop_orders": orders}


def write(rows, folder):
    """Write each table to ``folder`` as Parquet; tables missing from ``rows`` are written empty."""
    schemas = {name: table.schema for name, table in TABLES.items()}
    schemas |= {name: TABLES[table].drop_schema for table, name in DROP_TABLES.items()}
    for name, schema in schemas.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
