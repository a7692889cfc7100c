"""Generate a dataset from small pools of edge-case values so that collisions are frequent.

All data is synthetic, including the deliberately corrupted messages and files.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    to_json_string,
    customer,
    make_message,
    purchase,
    utc,
)
from tillhouse.sources.dataset import INPUT_TABLES

CUSTOMER_IDS = ["walk-in"] * 8 + ["", " c1", "C1", "é", *(f"c{n}" for n in range(14))]
CATEGORIES = ["Gadgets", "House & Yard"] * 3 + [
    "gadgets",
    "Gadgets ",
    "a/b: 5%",
    "Café",
    "",
    None,
]
PRODUCTS = [
    "Lamp",
    "Mat",
    "Tray",
    " Lamp ",
    "lamp",
    'Hose 12"',
    "𝔷ed",
    "～",
    " ",
    "",
    None,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.01", "-5.00", "4.90", "12.25", "24.50", "47.63"]),
]
SALE_TIMES = [
    utc(1970, 1, 1),
    utc(2024, 3, 1),
    utc(2024, 3, 10, 5, 29, 30),
    utc(2024, 8, 31, 23, 59),
    utc(2024, 11, 3, 3, 45),
    utc(2024, 11, 22, 9),
    utc(2024, 11, 25, 11, 59),
    utc(2024, 11, 29, 9),
    utc(2024, 12, 9, 5, 59),
    utc(2024, 12, 31, 23, 59),
]
SEND_MINUTES = [0, 4, 5, 10, 40, 70.001, 100, 1439.999, 1440, 1445, 10079, 10080, 10100]
MALFORMED_VALUES = [
    None,
    b"",
    b"\xff\xfe",
    "timed out",
    "[]",
    "7",
    '{"data": 5}',
    '{"data": {"cus',
]


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    return write_tables(data_dir, EdgeCaseGenerator(seed).tables())


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def category_rules() -> list[dict]:
    return [
        {
            "product_category": name,
            "min_price": Decimal(low),
            "max_price": Decimal(high),
            "mean_quantity": 1.5,
            "month_weights": [1 + month * low / 10 for month in range(12)],
        }
        for name, low, high in [
            ("Gadgets", 8, 150),
            ("House & Yard", 2, 24),
            ("Unsold", 1, 5),
        ]
    ]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        customers = {row["customer_id"]: row for row in self.many(self.customer, 40)}
        purchases = {
            (r["customer_id"], r["purchase_id"]): r
            for r in self.many(self.purchase, 700)
        }
        return {
            "stored_customers": list(customers.values())[:-3],
            "stored_purchases": list(purchases.values()),
            "stored_events": [self.event(index) for index in range(200)],
            "customer_messages": self.messages(self.customer, 120),
            "purchase_messages": self.messages(self.purchase, 400),
            "dump_files": [self.dump(index) for index in range(30)],
            "order_lines": [self.order_line(index) for index in range(300)],
            "lookup_requests": [self.request(index) for index in range(80)],
            "category_rules": category_rules(),
        }

    def many(self, factory, count: int) -> list:
        return [factory() for _ in range(count)]

    def sale_time(self):
        offset = timedelta(seconds=self.pick([0, 0, 0, 0.5, 60, 60.000001]))
        return self.pick([None, *(timestamp + offset for timestamp in SALE_TIMES)])

    def customer(self) -> dict:
        birth_dates = [
            date(1944, 1, 1),
            date(1944, 1, 2),
            date(2007, 1, 1),
            date(2007, 1, 2),
            None,
        ]
        return customer(
            self.pick(CUSTOMER_IDS),
            email=self.pick(
                ["a@b.example", " A@b.example", "c@d.example\n", "none", "", None]
            ),
            phone=self.pick(
                ["555-010-0001", "(555) 0100001", "555 0102", "12", None, None]
            ),
            city=self.pick(["Varnmouth", "Varnmouth", "varnmouth", "", None]),
            state=self.pick(["Fenland", None]),
            zip_code=self.pick(["01970", "01970", "1970", "０１９７０"]),
            date_of_birth=self.pick(birth_dates),
            gender=self.pick(["Male", "Other", "male", "", None]),
            updated_at=self.sale_time(),
        )

    def purchase(self) -> dict:
        sold_at = self.sale_time()
        return purchase(
            self.pick(["", "Z", *(f"p{index}" for index in range(120))]),
            customer_id=self.pick(CUSTOMER_IDS),
            product_name=self.pick(PRODUCTS + ["Lamp"] * 4),
            product_category=self.pick(CATEGORIES),
            product_price=self.pick(AMOUNTS),
            quantity=self.pick([None, -1, 0, 2, 2, 10, 11]),
            total_amount=self.pick(AMOUNTS + AMOUNTS[-1:] * 8),
            purchase_date=sold_at,
            payment_method=self.pick(["Cash", "cash", "", None]),
            store_location=self.pick(["Oakport, OA"] * 4 + ["Elmford, EL", "", None]),
            discount_amount=self.pick(AMOUNTS),
            created_at=sold_at
            and sold_at + timedelta(seconds=self.pick([-1, 0, 3600, 3601])),
        )

    def payload(self, factory) -> dict:
        """Build a record, occasionally injecting null, mistyped, invalid or extra fields."""
        faults = [
            {"customer_id": None},
            {"customer_id": 7, "purchase_id": 7},
            {"purchase_id": None},
            {"quantity": "2", "total_amount": "1.005", "tags": [1], "gift": True},
            {
                "quantity": 2.0,
                "product_price": 123456789.0,
                "extra": {"customer_id": "c2"},
            },
            {
                "purchase_date": "2024-02-30",
                "date_of_birth": "1990-01-01T23:00:00-05:00",
            },
        ]
        return factory() | self.pick(faults + [{}] * 20)

    def messages(self, factory, count: int) -> list[dict]:
        offsets = self.random.sample(range(2**16 - count, 2**16 + count), count)
        envelopes = [{}] * 9 + [
            {"event_type": ""},
            {"timestamp": "soon"},
            {"event_type": "a/B"},
        ]
        messages = [
            make_message(
                offset,
                (
                    self.pick(MALFORMED_VALUES)
                    if self.random.random() < 0.1
                    else self.payload(factory)
                ),
                self.pick(SEND_MINUTES),
                self.pick([0, 0, 1, 5]),
                **self.pick(envelopes),
            )
            for offset in offsets
        ]
        return messages + self.random.sample(messages, count // 10)

    def event(self, index: int) -> dict:
        event_type = self.pick(
            ["purchase_made"] * 3 + ["customer_created", "PURCHASE_MADE", ""]
        )
        text = to_json_string(
            self.payload(self.purchase if "purchase" in event_type else self.customer)
        )
        return {
            "event_id": f"e{index // 2}",
            "event_type": event_type,
            "event_timestamp": self.pick(SALE_TIMES) + timedelta(seconds=index % 2),
            "customer_id": self.pick([None, None, *CUSTOMER_IDS]),
            "event_data": self.pick([text] * 8 + [text[:-1], f"[{text}]", None]),
            "processed": self.pick([True, False, None]),
            "created_at": self.sale_time(),
        }

    def dump(self, index: int) -> dict:
        kind = self.pick(["customers", "purchases", "purchases", "Customers"])
        factory = self.purchase if kind == "purchases" else self.customer
        elements = [
            self.payload(factory),
            self.pick([7, None, [], to_json_string(factory())]),
            factory(),
        ]
        text = to_json_string(elements, indent=2)
        variants = [text] * 5 + [
            text[:-2],
            text + " and more",
            "[]",
            "",
            to_json_string(factory()),
        ]
        return {
            "file_name": f"{index}.json",
            "record_kind": kind,
            "file_text": self.pick(variants),
        }

    def order_line(self, line_id: int) -> dict:
        prices = [
            "-1",
            "0",
            "9.985",
            "9.995",
            "10.25",
            "10.75",
            "99.75",
            "100.5",
            "99999999.9999",
        ]
        return {
            "line_id": line_id,
            "customer_id": self.pick([None, "", "c1"]),
            "product_name": self.pick(PRODUCTS),
            "product_category": self.pick(CATEGORIES),
            "raw_price": self.pick([None, *map(Decimal, prices)]),
            "quantity": self.pick([None, -3, 0, 1, 2**31 - 1]),
            "discount_rate": self.pick(
                [None, *map(Decimal, ["0", "0.1", "1", "-0.5", "9.9999"])]
            ),
        }

    def request(self, request_id: int) -> dict:
        kind = self.pick(["customer", "email", "purchases"] * 3 + ["erase", None])
        values = ["a@b.example", "none", ""] if kind == "email" else CUSTOMER_IDS
        return {
            "request_id": request_id,
            "request_kind": kind,
            "lookup_value": self.pick([None, "nobody", *values]),
            "row_limit": self.pick([None, -1, 0, 1, 15, 16, 17, 2**31 - 1]),
        }
