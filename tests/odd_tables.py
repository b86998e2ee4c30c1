"""Small synthetic test tables with a high rate of every kind of data quality issue.

Dimension keys are unique, and rows that share a message, change or flat sale ID are exact duplicates.
There are no other guarantees: expect nulls throughout, extreme values, and skewed keys.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

LONG_IDS = [-(2**63), -64, -1, 0, 2**63 - 1]
INT_EXTREMES = [-(2**31), 2**31 - 1]
NAMES = [
    "North",
    "north",
    "North ",
    "South",
    "",
    "é",
    "e\u0301",
    "🛒" * 80,
    "\uff5e",
    "x" * 201,
]
DAYS = [date(2019, 2, 28), date(2019, 3, 1), date(2019, 4, 30), date(2019, 5, 1)] + [
    date(year, month, day)
    for year in (2018, 2019, 2020)
    for month in (3, 11)
    for day in (2, 8, 9)
]


class _RandomDataGenerator(Random):
    def odd(self, value: object, *edge_cases: object) -> object:
        """Return ``value`` 90% of the time, otherwise null or one of ``edge_cases``."""
        return self.choice([None, *edge_cases]) if self.random() < 0.1 else value

    def name(self) -> str | None:
        return self.odd(self.choice(NAMES[:-1]), NAMES[-1], 'line\n"break"')

    def key(self, rows: list[tuple]) -> int | None:
        """Sample a foreign key from ``rows``: the first about a third of the time, sometimes null or orphaned."""
        return self.odd(
            (rows[0] if self.random() < 0.35 else self.choice(rows))[0], 987_654
        )

    def price(self) -> Decimal | None:
        valid_price = Decimal(self.randint(0, 900)) / 100
        return self.odd(valid_price, Decimal("-0.50"), Decimal("9999999999.99"))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    return (
        _star(rng)
        | _generate_snowflake_tables(rng)
        | {"run_log": _generate_run_log(rng)}
    )


def _star(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    calendar = [
        (
            key,
            rng.odd(day),
            rng.odd(day.year, 20190, *INT_EXTREMES),
            rng.odd((day.month + 2) // 3, 5, 10),
            rng.odd(day.month, 0, 13),
            rng.odd(day.day, 32),
            rng.odd(None, 7, 100),
        )
        for key, day in zip([*range(1, 20), *LONG_IDS], DAYS * 2)
    ]
    products = [
        (
            key,
            rng.odd(f"P{key // 2}", ""),
            rng.name(),
            rng.name(),
            "Brand",
            rng.odd(f"P{key % 23}", ""),
        )
        for key in [*range(1, 30), *LONG_IDS]
    ]
    stores = [
        (key, *(rng.name() for _ in range(4)), rng.odd("Mini", "y" * 41))
        for key in [*range(1, 16), *LONG_IDS]
    ]

    def make_sale() -> tuple:
        foreign_keys = rng.key(calendar), rng.key(products), rng.key(stores)
        quantity = rng.odd(rng.randint(0, 9), -3, 99_999_999, *INT_EXTREMES)
        valid_discount = Decimal(rng.choice(["0", "12.5", "50", "100"]))
        discount = rng.odd(valid_discount, Decimal(-5), Decimal(250))
        return *foreign_keys, quantity, rng.price(), discount

    def make_payload() -> str | None:
        values = rng.randint(580, 700), *make_sale()
        fields = ["" if value is None else str(value) for value in values]
        text = rng.choice([";", " ; "]).join(fields[: rng.choice([6, 7, 7])])
        return rng.odd(text, "", f"{text}\n", f"+{text}", f"{text};;")

    base_time = datetime(2020, 10, 1, 12)
    facts = [
        (rng.odd(key, 3, 3, key + 1, *LONG_IDS), *make_sale(), rng.price())
        for key in range(600)
    ]
    changes = [
        (
            key,
            base_time + timedelta(hours=rng.randint(0, 5)),
            rng.odd(rng.choice("IUUD"), "u", "X"),
            rng.odd(rng.randint(560, 620), 3, *LONG_IDS),
            *make_sale(),
        )
        for key in range(200)
    ]
    return {
        "dim_calendar": calendar,
        "dim_product": products,
        "dim_store": stores,
        "fact_sales": rng.with_copies(facts),
        "sale_feed": rng.with_copies(
            [(key, base_time, make_payload()) for key in range(300)]
        ),
        "sale_changes": rng.with_copies(changes),
    }


def _generate_snowflake_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    regions = [(key, rng.name()) for key in [1, 2, 3, 5, 123, 1234, 1235, *LONG_IDS]]
    stores = [(key, rng.key(regions), rng.name()) for key in [*range(1, 25), *LONG_IDS]]
    products = [(key, rng.name(), rng.price()) for key in [*range(1, 25), *LONG_IDS]]

    def make_quantity() -> int | None:
        return rng.odd(rng.choice([1, 2, 7, 4000]), 0, -4000, *INT_EXTREMES)

    def make_sale_line() -> tuple | None:
        product = rng.odd((rng.key(products), rng.name(), rng.price()))
        sale_id = rng.odd(rng.randint(380, 600))
        return rng.odd((sale_id, make_quantity(), rng.odd(rng.choice(DAYS)), product))

    def make_store() -> tuple | None:
        sale_lines = [
            make_sale_line() for _ in range(rng.choice([0, 1, 5, 9, 100, 101]))
        ]
        return rng.odd(
            (rng.key(stores), rng.name(), rng.odd(sale_lines)), (None, None, None)
        )

    sales = [
        (
            key,
            rng.key(stores[:-8]),
            rng.key(products),
            make_quantity(),
            rng.odd(rng.choice(DAYS)),
        )
        for key in [*range(1, 400), *LONG_IDS]
    ]
    nested_regions = [
        (key, rng.name(), [make_store() for _ in range(7)])
        for key in (1, 2, 77, 1234, -1)
    ]
    nested_regions += [
        (3, None, None),
        (5, "Empty", []),
        (6, "Nulls", [None, (None, None, [None])]),
    ]
    return {
        "snow_region": regions,
        "snow_store": stores,
        "snow_product": products,
        "snow_sale": rng.with_copies(sales),
        "region_objects": nested_regions,
    }


def _generate_run_log(rng: _RandomDataGenerator) -> list[tuple]:
    prefixes = ["Q1", "Q1", "A_B", "", "X_BTREE", "é\n"]
    suffixes = ["_NO_IDX", "_BTREE", "_BITMAP", "_btree"]
    rows = []
    for run_id in range(60):
        statement_id = rng.choice(prefixes) + rng.choice(suffixes)
        for step_id in range(rng.choice([1, 4, 7, 20])):
            parent_id = None
            if step_id:
                parent_id = rng.odd(
                    rng.randint(max(0, step_id - 2), step_id - 1),
                    step_id,
                    step_id + 1,
                    99,
                )
            operation = rng.odd(
                "SELECT STATEMENT", "select statement x", " SELECT STATEMENT"
            )
            ids = rng.odd(statement_id), rng.odd(run_id)
            cost = rng.odd(rng.randint(-1, 50), 0)
            rows.append(
                (
                    *ids,
                    None,
                    operation,
                    None,
                    rng.odd(step_id),
                    parent_id,
                    cost,
                    None,
                    None,
                )
            )
    return rng.with_copies(rows)
