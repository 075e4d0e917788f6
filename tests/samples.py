"""Marketplace test datasets. All data, including review comments and corrupt records, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from marketlens.sources.schemas import (
    CATEGORIES,
    CSV_RECORDS,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_STRINGS = [
    *(None, "", " ", "  padded ", "\t", "NULL", "\\N", "#hash", "ends in \\"),
    *('"', '""', 'said "no", twice', "one\ntwo", "one\r\ntwo", "gap\n\n", "return\r"),
    *(
        "ação",
        "ac\N{COMBINING CEDILLA}",
        "\N{PACKAGE}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    ),
]


def at(moment: str) -> datetime:
    """Parse an ISO timestamp that omits the year as a datetime in 2020."""
    return datetime.fromisoformat(f"2020-{moment}")


def five_orders() -> dict[Table, list[tuple]]:
    """Return a valid dataset small enough to calculate expected results by hand."""
    return {
        CUSTOMERS: [
            ("c1", "u1", 1, "north", "SP"),
            ("c2", "u1", 2, "coast", "RJ"),
            ("c3", "u2", 1, "north", "SP"),
            ("c4", "u3", 3, "hills", "MG"),
            ("c5", "u4", 2, "coast", "RJ"),
        ],
        SELLERS: [("s1", 1, "north", "SP"), ("s2", 2, "coast", "RJ")],
        CATEGORIES: [("livros", "books"), ("audio", "audio")],
        PRODUCTS: [("p1", "livros"), ("p2", "audio"), ("p3", None), ("p4", "novo")],
        ORDERS: [
            (
                "o1",
                "c1",
                "delivered",
                at("01-10T10"),
                None,
                None,
                at("01-13T22"),
                at("01-20"),
            ),
            (
                "o2",
                "c2",
                "delivered",
                at("03-05"),
                None,
                None,
                at("03-20T12"),
                at("03-20"),
            ),
            ("o3", "c3", "shipped", at("01-20"), None, None, None, at("02-10")),
            ("o4", "c4", "canceled", at("04-01"), None, None, None, at("04-20")),
            ("o5", "c5", "created", at("03-15"), None, None, None, at("04-01")),
        ],
        ITEMS: [
            ("o1", 1, "p1", "s1", None, Decimal(100), Decimal(10)),
            ("o1", 2, "p1", "s1", None, Decimal(100), Decimal(10)),
            ("o1", 3, "p2", "s2", None, Decimal(50), Decimal(5)),
            ("o2", 1, "p3", "s2", None, Decimal("40.01"), Decimal(50)),
            ("o3", 1, "p4", "s1", None, Decimal(600), Decimal(20)),
            ("o4", 1, "p1", "s1", None, Decimal(70), Decimal(7)),
        ],
        PAYMENTS: [
            ("o1", 1, "credit_card", 3, Decimal(250)),
            ("o1", 2, "voucher", 1, Decimal(25)),
            ("o2", 1, "boleto", 1, Decimal("90.01")),
            ("o3", 1, "credit_card", 10, Decimal(620)),
            ("o4", 1, "credit_card", 1, Decimal(77)),
        ],
        REVIEWS: [
            ("r1", "o1", 1),
            ("r2", "o1", 3),
            ("r3", "o2", 1),
            ("r3", "o3", 2),
            ("r4", "o4", 1),
        ],
        GEOLOCATION: [(1, Decimal("-23.5"), Decimal("-46.6"), "north", "SP")] * 2,
    }


def make_edge_case_marketplace(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate tables from a few edge-case values, with many nulls, ties and orphaned foreign keys."""
    rng = random.Random(seed)

    def pick(*values: object) -> object:
        return rng.choice(values)

    def random_foreign_key(prefix: str, count: int) -> str | None:
        return pick(
            None, "missing", *(f"{prefix}{rng.randrange(count)}" for _ in range(14))
        )

    def random_amount() -> Decimal | None:
        return pick(
            None,
            *map(Decimal, ("0", "-5.01", "0.01", "10", "10", "10", "499.99", "500")),
        )

    def random_state_code() -> str | None:
        return pick("KA", "KA", "KA", "KA", "VE", "ka", "K", "KA\n", "", None)

    def random_timestamp(base_time: datetime | None) -> datetime | None:
        days = pick(None, -1.5, 0, 3, 3.5, 7, 14.999, 15, 30, 31, 90)
        if days is None:
            return None
        return (base_time or datetime(2024, 1, 1)) + timedelta(
            days, microseconds=pick(0, 0, 0, 1)
        )

    def random_order(order_id: str) -> tuple:
        # The first timestamp falls in the daylight saving time gap in America/New_York.
        timestamps = (
            "2023-03-12 02:30",
            "2023-02-28 23:59:59",
            "2023-11-02 01:30",
            "2024-06-30",
        )
        purchase_time = pick(
            None, *map(datetime.fromisoformat, (*timestamps, *timestamps, "2024-07-01"))
        )
        status = pick(
            *["delivered"] * 5, "canceled", "unavailable", "Canceled", "", None
        )
        return (
            order_id,
            random_foreign_key("c", 60),
            status,
            purchase_time,
            *(random_timestamp(purchase_time) for _ in range(4)),
        )

    def random_location() -> tuple:
        return pick(None, 0, 1, 2, 3), pick(*EDGE_CASE_STRINGS), random_state_code()

    def random_coordinate() -> Decimal | None:
        return pick(None, Decimal(rng.randrange(-300, 300)) / 10, Decimal("1.0000001"))

    orders = [random_order(f"o{number}") for number in range(90)]
    purchase_times = {row[0]: row[3] for row in orders} | {"lost": None}
    category_names = (
        "pipas",
        "pipas",
        "chá",
        "twin",
        "void",
        "bare",
        "novo",
        " pipas",
        "",
        "  ",
        None,
    )
    tables = {
        CUSTOMERS: [
            (f"c{n}", pick("", *[random_foreign_key("u", 30)] * 9), *random_location())
            for n in range(60)
        ],
        SELLERS: [(f"s{n}", *random_location()) for n in range(30)],
        CATEGORIES: [
            *[("pipas", "kites_gliders"), ("chá", "tea_ware"), ("twin", "tea_ware")],
            *[
                ("void", None),
                ("bare", ""),
                ("unused", "unused"),
                ("unknown", "not_known"),
            ],
        ],
        PRODUCTS: [
            (f"p{n}", pick(*category_names), pick(None, 0, 2_147_483_647))
            for n in range(40)
        ],
        ORDERS: orders,
        ITEMS: [
            (
                order_id,
                n,
                random_foreign_key("p", 40),
                random_foreign_key("s", 30),
                random_timestamp(purchase_times[order_id]),
                random_amount(),
                random_amount(),
            )
            for order_id in purchase_times
            for n in range(pick(0, 1, 1, 2, 3, 8))
        ],
        PAYMENTS: [
            (
                order_id,
                n,
                pick("boleto", "voucher", "Boleto", "", None),
                pick(None, -1, 0, 3),
                random_amount(),
            )
            for order_id in purchase_times
            for n in range(pick(0, 1, 2, 3))
        ],
        REVIEWS: [
            (f"r{n}", order_id, pick(None, *range(7)), None, pick(*EDGE_CASE_STRINGS))
            + (
                random_timestamp(purchase_times[order_id]),
                random_timestamp(purchase_times[order_id]),
            )
            for order_id in purchase_times
            for n in rng.sample(range(300), pick(0, 1, 2, 3))
        ],
        GEOLOCATION: [
            (
                pick(None, 0, 1, 2),
                random_coordinate(),
                random_coordinate(),
                *random_location()[1:],
            )
            for _ in range(60)
        ],
        ORDER_UPDATES: [
            (
                n,
                datetime(2024, 11, pick(1, 2, 3)),
                datetime(2024, 11, pick(3, 4, 5), 1, 30),
            )
            + pick(
                rng.choice(orders), *[random_order(f"o{rng.randrange(75, 105)}")] * 3
            )
            for n in range(80)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 3)
        rng.shuffle(rows)
    return tables | {CSV_RECORDS: _make_edge_case_records()}


def _make_edge_case_records() -> list[tuple]:
    header = ",".join(ITEMS.columns)
    files = {
        (REVIEWS, "sound.csv"): [
            '"broken',
            'r,o,-5,"","a,""b""\r\nc\\",,2020-02-29 23:59:59',
        ],
        (REVIEWS, "faulty.csv"): [
            "h",
            "r,o,5,,,,",
            'r,o,5,a"b,,,',
            "r,o,5,,,",
            'r,o,"",,,,',
        ],
        (REVIEWS, "header_only.csv"): ["h"],
        (ITEMS, "plain.csv"): [
            BYTE_ORDER_MARK + header,
            ',1,"",s,"",1.5,-2',
            ',1,"",s,"",1.5,-2',
        ],
        (ITEMS, "twice.csv"): [header + ",price", "o,1,p,s,,1,2,3"],
        (ITEMS, "dates.csv"): [
            header,
            "o,1,p,s,2021-02-29 00:00:00,1,2",
            "o,1,p,s,,,2",
        ],
    }
    records = [
        (file_name, record_no, table.name, text)
        for (table, file_name), texts in files.items()
        for record_no, text in enumerate(texts)
    ]
    return [*records, ("headless.csv", 1, ITEMS.name, "o,1,p,s,,1,2")]
