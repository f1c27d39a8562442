"""Generate small random tables with many edge cases. All names, emails and addresses are synthetic.

IDs require 64 bits and have gaps, foreign keys can be orphaned, numbers can be zero or negative, strings
differ only in case or whitespace, and requests reference IDs that earlier requests will create or delete.
"""

import random
from datetime import date, datetime, timedelta

from tests.support.awkward_dumps import generate_edge_case_dump_lines
from tests.support.tables import request

BASE_ID = 5_000_000_000
TABLE_SIZES = {
    "categories": 9,
    "components": 10,
    "products": 24,
    "customers": 24,
    "addresses": 20,
    "customer_orders": 70,
    "company_orders": 30,
}
NAMES = [
    "Stool",
    "stool",
    "Stool ",
    " Stool",
    "Żółty 'Regał', 2",
    "ŻÓŁTY 'REGAŁ', 2  ",
    "",
    "🪑" * 255,
]
DAYS = [
    date(2000, 12, 31),
    date(2024, 2, 29),
    date(2025, 1, 4),
    date(2025, 1, 5),
    date(2025, 10, 1),
]
DAYS += [
    date(2025, 10, 2),
    date(2025, 12, 1),
    date(2025, 12, 2),
    date(2025, 12, 31),
    date(2026, 1, 2),
]
# Maps each ID argument to the procedure that creates the referenced row.
CREATE_ACTIONS_BY_KEY = {
    "order_id": "place_order",
    "company_order_id": "place_order",
    "customer_id": "register_customer",
    "product_id": "add_product",
}
# The second date is a DST transition in the test session's time zone, so its 02:00 hour does not exist.
LOG_DAYS = [date(2026, 3, 7), date(2026, 3, 8), date(2026, 3, 9), date(2026, 3, 10)]


def generate_edge_case_tables(
    seed: int, n_requests: int = 700, n_follow_ups: int | None = None
) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    tables = generator.stored_tables() | {
        "requests": generator.log(n_requests),
        "dump_lines": generate_edge_case_dump_lines(seed),
    }
    return tables | {
        "follow_ups": generator.follow_ups(
            tables, n_requests // 3 if n_follow_ups is None else n_follow_ups
        )
    }


class _DataGenerator(random.Random):
    def ids(self, table: str) -> list[int]:
        return [BASE_ID + n for n in range(TABLE_SIZES[table]) if n != 3]

    def stored_id(self, table: str) -> int:
        """Return an ID from the first two thirds of the table, leaving the rest unreferenced. One ID is a hot key."""
        return BASE_ID + self.choice(
            [
                0,
                self.randrange(TABLE_SIZES[table] * 2 // 3),
                self.randrange(TABLE_SIZES[table] * 2 // 3),
            ]
        )

    def requested_id(self, table: str) -> int | None:
        return self.maybe(
            BASE_ID
            + self.choice([0, *self.choices(range(TABLE_SIZES[table] * 4 // 3), k=5)]),
            0.03,
        )

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def price(self) -> float:
        return self.choice(
            [0.0, -4.5, 10.0, 100.0, 100.0, round(self.uniform(1, 300), 2)]
        )

    def email(self) -> str:
        address = f"ü{self.randrange(40)}@example.com"
        return self.choice([address, address.upper(), address + " ", " " + address])

    def rows(self, ids, **columns) -> list[dict]:
        rows = [
            {"id": row_id, **{name: generate() for name, generate in columns.items()}}
            for row_id in ids
        ]
        return self.sample(rows, len(rows))

    def stored_tables(self) -> dict[str, list[dict]]:
        def random_name():
            return self.choice(NAMES)

        def foreign_key_to(table):
            return lambda: self.stored_id(table)

        def random_payment():
            paid_at = datetime.combine(
                self.choice(DAYS), datetime.min.time()
            ) + timedelta(hours=self.choice([0, 23.9]))
            return self.maybe(
                {
                    "transaction_id": self.maybe("tx"),
                    "payment_date": self.maybe(paid_at),
                },
                0.3,
            )

        return {
            "categories": self.rows(self.ids("categories"), category_name=random_name),
            "components": self.rows(
                self.ids("components"),
                component_name=random_name,
                unit_price=self.price,
            ),
            "products": self.rows(
                self.ids("products"),
                product_name=random_name,
                labor_price=self.price,
                current_stock=lambda: self.choice([-3, 0, 1, 2, 5, 9, 33]),
                production_time_hours=lambda: self.choice(
                    [-2, 0, 1, 3, 3, 8, 8, 20, 40, 161]
                ),
                category_id=foreign_key_to("categories"),
                margin=lambda: self.choice([0.0, 0.9, 1.4, 2.0]),
            ),
            "product_elements": self.rows(
                range(30),
                component_id=foreign_key_to("components"),
                product_id=foreign_key_to("products"),
                quantity=lambda: self.randint(-1, 5),
            ),
            "customers": self.rows(
                self.ids("customers"),
                first_name=random_name,
                last_name=random_name,
                email=self.email,
            ),
            "addresses": self.rows(
                self.ids("addresses"),
                customer_id=foreign_key_to("customers"),
                address_line_1=random_name,
                city=random_name,
            ),
            "customer_orders": self.rows(
                self.ids("customer_orders"),
                customer_id=foreign_key_to("customers"),
                order_date=lambda: self.choice(DAYS[: self.randint(1, len(DAYS))]),
                shipment_id=lambda: self.maybe(self.randrange(99), 0.5),
                address_id=lambda: self.maybe(self.stored_id("addresses")),
                shipper_name=lambda: self.maybe(self.choice(NAMES[:3])),
                payment=random_payment,
            ),
            "order_details": self.rows(
                range(BASE_ID, BASE_ID + 300, 2),
                product_id=foreign_key_to("products"),
                order_id=foreign_key_to("customer_orders"),
                quantity=lambda: self.randint(-1, 6),
                unit_price=self.price,
                discount=lambda: self.choice([None, 0, 7, 100, 120]),
            ),
            "reviews": self.rows(
                range(-5, 75),
                product_id=foreign_key_to("products"),
                customer_id=foreign_key_to("customers"),
                rating=lambda: self.randint(1, 5),
                review=lambda: self.choice([None, "", "fine\n🙂", "long " * 9000]),
            ),
            "company_orders": self.rows(
                self.ids("company_orders"),
                product_id=foreign_key_to("products"),
                quantity=lambda: self.choice([-2, 0, 1, 4, 20]),
                order_date=lambda: self.choice(DAYS[4:] + LOG_DAYS[:3]),
            ),
        }

    def log(self, count: int) -> list[dict]:
        rows = []
        for n in range(count):
            sent_at = datetime.combine(self.choice(LOG_DAYS), datetime.min.time())
            role = self.choice(
                [
                    "Manager",
                    "MANAGER",
                    "warehouseworker",
                    "SalesPerson",
                    "SalesPerson ",
                    "Cook",
                    None,
                ]
            )
            header = {
                "seq": BASE_ID + 7 * n,
                "statement_id": n // 14,
                "sent_at": sent_at + timedelta(minutes=self.choice([0, 150, 1439])),
                "role_name": role,
            }
            rows.append(header | self.any_request())
        rows += self.sample(rows, count // 10)
        return self.sample(rows, len(rows))

    def follow_ups(self, tables: dict[str, list[dict]], count: int) -> list[dict]:
        """Generate a later log that reuses a few `seq` values, updates order lines and often references rows by `origin_seq`."""
        prior_requests = [
            row
            for _, row in sorted(
                {row["seq"]: row for row in tables["requests"]}.items()
            )
        ]
        rows = [
            row
            for _, row in sorted({row["seq"]: row for row in self.log(count)}.items())
        ]
        seq_offset = 7 * max(len(prior_requests) - 2, 0)
        for row in rows:
            row["seq"] += seq_offset
            if (
                row["object_name"] in ("order_details", "check_availability")
                and self.random() < 0.6
            ):
                order_line = self.choice(tables["order_details"])
                row |= request(
                    "update order_details",
                    order_id=order_line["order_id"],
                    product_id=order_line["product_id"],
                )
            id_columns = [
                id_column for id_column in CREATE_ACTIONS_BY_KEY if id_column in row
            ]
            if id_columns and self.random() < 0.6:
                id_column = (
                    id_columns[0] if self.random() < 0.7 else self.choice(id_columns)
                )
                create_requests = [
                    prior
                    for prior in prior_requests
                    if prior["object_name"] == CREATE_ACTIONS_BY_KEY[id_column]
                ]
                origin = self.choice(
                    [
                        *create_requests[-3:] * 3,
                        row,
                        {"seq": row["seq"] + 7},
                        {"seq": 1},
                    ]
                )
                if row["action_name"] == "update":
                    row["product_id"] = origin.get("product_id")
                row |= {
                    id_column: self.maybe(row[id_column], 0.9),
                    "origin_seq": origin["seq"],
                }
            if row["object_name"] == "place_order":
                row["column_names"] = self.choice([None, ["quantity"], ["discount"]])
            prior_requests.append(row)
        rows += self.sample(rows, count // 10)
        return self.sample(rows, len(rows))

    def any_request(self) -> dict:
        def sample_columns(*names):
            return self.maybe(
                [
                    name
                    for name in (*names, None)
                    if self.random() < (0.7 if name else 0.05)
                ],
                0.05,
            )

        def maybe_corrupt(value):
            return self.choices([value, None, "x" * 256], [30, 1, 1])[0]

        product_id = self.requested_id("products")
        order_id = self.requested_id("customer_orders")
        customer_id = self.requested_id("customers")
        component_id = self.requested_id("components")
        quantity = self.choices([None, -1, 0, 1, 2, 3, 7], [1, 1, 1, 20, 10, 10, 5])[0]
        discount = self.choices([None, -1, 0, 100, 101], [5, 1, 20, 5, 1])[0]
        new_customer = {
            name: maybe_corrupt(self.choice(NAMES))
            for name in ("first_name", "last_name", "city", "country")
        }
        new_customer |= {
            "email": maybe_corrupt(self.email()),
            "address_line_1": maybe_corrupt(""),
        }
        new_customer |= {
            "postal_code": self.choices([None, "9" * 20, "9" * 21], [5, 5, 1])[0]
        }
        new_product = {
            "product_name": maybe_corrupt(self.choice(NAMES)),
            "category_name": maybe_corrupt(self.choice(NAMES)),
            "labor_price": self.maybe(self.price()),
            "production_time_hours": self.maybe(self.choice([0, 2, 30])),
        }
        line_values = {
            "quantity": quantity,
            "unit_price": self.maybe(self.price(), 0.03),
            "discount": discount,
        }
        product_update = {
            "labor_price": self.maybe(
                self.choice(
                    [0.0, 1.0, 9.99, 10.0, 20.0, 40.0, 100.0, 200.0, 200.01, 400.0]
                )
            ),
            "current_stock": self.maybe(self.randint(-2, 9)),
        }
        line_target = {
            "column_names": sample_columns(*line_values),
            "order_id": order_id,
            "product_id": product_id,
        }
        price_update = {
            "column_names": sample_columns("unit_price"),
            "unit_price": line_values["unit_price"],
        }
        order_args = {
            "customer_id": customer_id,
            "product_id": product_id,
            "quantity": quantity,
            "discount": discount,
        }
        no_arg_statements = [
            "select components",
            "select products",
            "execute order_value",
            "insert customers",
        ]
        weighted_requests = [
            (30, request("execute place_order", **order_args)),
            (
                5,
                request(
                    "execute check_availability",
                    product_id=product_id,
                    quantity=quantity,
                ),
            ),
            (
                6,
                request(
                    "execute complete_production",
                    company_order_id=self.requested_id("company_orders"),
                ),
            ),
            (
                6,
                request(
                    "execute cancel_order",
                    order_id=self.maybe(BASE_ID + self.randrange(1, 100)),
                    reason="made up",
                ),
            ),
            (
                6,
                request(
                    "execute register_customer", new_customer=self.maybe(new_customer)
                ),
            ),
            (4, request("execute add_product", new_product=self.maybe(new_product))),
            (20, request("insert order_details", **line_target, **line_values)),
            (
                12,
                request(
                    "update products",
                    column_names=sample_columns(*product_update),
                    product_id=product_id,
                    **product_update,
                ),
            ),
            (
                4,
                request("update components", component_id=component_id, **price_update),
            ),
            (
                4,
                request(
                    "delete categories", category_id=self.requested_id("categories")
                ),
            ),
            (3, request("delete customers", customer_id=customer_id)),
            (3, request("delete products", product_id=product_id)),
            (2, request("delete components", component_id=component_id)),
            (3, request("delete customer_orders", order_id=order_id)),
            (3, request(self.choice(no_arg_statements))),
        ]
        weights, requests = zip(*weighted_requests)
        return self.choices(requests, weights)[0]
