"""The business as Python dicts, changed one request at a time. The bulk jobs must agree with it."""

from collections import Counter, defaultdict

from stockwright.sources.schemas import EXPORTED_TABLES, FOREIGN_KEYS, KEY_NAMES
from tests.support.tables import read_rows

EDITABLE_COLUMNS = ("quantity", "unit_price", "discount")

_CREATED_ID_COLUMNS = {
    "execute register_customer": "customer_id",
    "execute add_product": "product_id",
    "execute place_order": "order_id",
}
_RESOLVED_COLUMNS = (
    "seq",
    "action_name",
    "object_name",
    *_CREATED_ID_COLUMNS.values(),
    "company_order_id",
)


def find_violation(lines: list[dict]) -> str | None:
    faults = {
        "missing_value": lambda line: None in (line["quantity"], line["unit_price"]),
        "invalid_discount": lambda line: not 0 <= (line["discount"] or 0) <= 100,
        "invalid_quantity": lambda line: line["quantity"] < 1,
    }
    return next(
        (name for name, shows in faults.items() if any(map(shows, lines))), None
    )


def _normalize_key(text: str | None) -> str | None:
    return None if text is None else text.rstrip(" ").lower()


def _request_kind(request: dict) -> str:
    return f"{request['action_name']} {request['object_name']}"


def _has_invalid_discount(row: dict) -> bool:
    return row["discount"] is not None and not 0 <= row["discount"] <= 100


class Shop:
    """Each handler returns the outcome columns of its request."""

    def __init__(self, folder: str, capacity: int = 160, reuse_ids: bool = True):
        self.tables = {
            name: {row["id"]: row for row in read_rows(folder, name)}
            for name in EXPORTED_TABLES
        }
        self.log = [
            row
            for _, row in sorted(
                {row["seq"]: row for row in read_rows(folder, "requests")}.items()
            )
        ]
        self.folder, self.products = folder, self.tables["products"]
        self.capacity = capacity
        self.reuse_ids = reuse_ids
        self.highest_ever = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.moved = defaultdict(Counter)
        self.retained_payments = []
        self.single_row = {
            "execute check_availability": self.check_availability,
            "execute place_order": self.place_order,
            "execute complete_production": self.complete_production,
            "execute cancel_order": self.cancel_order,
            "execute register_customer": self.register_customer,
            "execute add_product": self.add_product,
            "update products": self.update_product,
            "update components": self.update_component,
        } | {
            f"delete {name}": self.delete_row
            for name in ("customers", "products", "components", "customer_orders")
        }
        self.multi_row = {
            "insert order_details": self.insert_lines,
            "delete categories": self.delete_categories,
        }

    def apply(self, *kinds: str) -> list[dict]:
        """Apply the requests of these kinds in order. A statement runs when its first row arrives."""
        statements = defaultdict(list)
        for request in self.log:
            if (kind := _request_kind(request)) in kinds:
                shared = (
                    (request["statement_id"], request["order_id"])
                    if kind in self.multi_row
                    else request["seq"]
                )
                statements[kind, shared].append(request)
        outcomes = []
        for (kind, _), rows in statements.items():
            results = (
                self.multi_row[kind](rows)
                if kind in self.multi_row
                else [self.single_row[kind](rows[0])]
            )
            header = ("seq", "action_name", "object_name")
            outcomes += [
                {name: row[name] for name in header} | result
                for row, result in zip(rows, results)
            ]
        return outcomes

    def apply_with_follow_ups(self) -> list[dict]:
        """Apply both logs as one, filling in each row's null ids from its origin when its statement runs."""
        later = {row["seq"]: row for row in read_rows(self.folder, "follow_ups")}
        statements = defaultdict(list)
        created = {}
        outcomes = []
        for _, row in sorted((later | {row["seq"]: row for row in self.log}).items()):
            kind = _request_kind(row)
            follows_up = "origin_seq" in row
            if (
                follows_up
                and kind == "execute place_order"
                and "discount" not in (row["column_names"] or [])
            ):
                row["discount"] = 0
            handler = (
                self.edit_lines
                if follows_up and kind == "update order_details"
                else self.multi_row.get(kind)
            )
            statements[
                handler,
                (row["statement_id"], row["order_id"]) if handler else row["seq"],
            ].append(row)
        for (handler, _), rows in statements.items():
            for row in rows:
                row |= {
                    name: key
                    for name, key in created.get(row.get("origin_seq"), {}).items()
                    if row[name] is None
                }
            single = self.single_row.get(
                _request_kind(rows[0]), lambda _: {"outcome": "skipped"}
            )
            for row, result in zip(
                rows, handler(rows) if handler else [single(rows[0])]
            ):
                if result["outcome"] == "production_ordered":
                    result["new_company_order_id"] = max(self.tables["company_orders"])
                if name := _CREATED_ID_COLUMNS.get(_request_kind(row)):
                    ids = {
                        name: result.get("new_id"),
                        "company_order_id": result.get("new_company_order_id"),
                    }
                    created[row["seq"]] = ids
                outcomes.append(
                    result | {name: row[name] for name in _RESOLVED_COLUMNS}
                )
        return outcomes

    def edit_lines(self, requests: list[dict]) -> list[dict]:
        draft, results = {}, []
        for row in requests:
            named = [
                draft.get(line["id"], line)
                for line in self.where("order_details", "order_id", row["order_id"])
            ]
            assigned = {
                name: row[name]
                for name in EDITABLE_COLUMNS
                if name in (row["column_names"] or [])
            }
            lines = [
                line | assigned
                for line in named
                if line["product_id"] == row["product_id"]
            ]
            if problem := find_violation(lines) if lines else "absent":
                results.append({"outcome": problem})
                continue
            draft |= {line["id"]: line for line in lines}
            priced = [line for line in lines if line["discount"] is not None]
            total = sum(
                line["quantity"] * line["unit_price"] * (1 - line["discount"] / 100)
                for line in priced
            )
            results.append(
                {"outcome": "updated", "line_total": total if priced else None}
            )
        if {result["outcome"] for result in results} <= {"updated", "absent"}:
            self.tables["order_details"] |= draft
            return results
        return [
            {"outcome": result["outcome"].replace("updated", "rolled_back")}
            for result in results
        ]

    def insert(self, table: str, **values) -> int:
        highest = (
            max(self.tables[table], default=0)
            if self.reuse_ids
            else self.highest_ever[table]
        )
        self.highest_ever[table] = highest + 1
        self.tables[table][highest + 1] = (
            dict.fromkeys(EXPORTED_TABLES[table]) | values | {"id": highest + 1}
        )
        return highest + 1

    def where(self, table: str, column: str, value) -> list[dict]:
        return [row for row in self.tables[table].values() if row[column] == value]

    def cost(self, product_id: int) -> float:
        cost = self.products[product_id]["labor_price"]
        for element in self.where("product_elements", "product_id", product_id):
            if component := self.tables["components"].get(element["component_id"]):
                cost += element["quantity"] * component["unit_price"]
        return cost

    def price(self, product_id: int) -> float:
        return self.cost(product_id) * self.products[product_id]["margin"]

    def load(self, day) -> int:
        booked = [
            o
            for o in self.where("company_orders", "order_date", day)
            if o["product_id"] in self.products
        ]
        return sum(
            o["quantity"] * self.products[o["product_id"]]["production_time_hours"]
            for o in booked
        )

    def check_availability(self, request: dict) -> dict:
        if not (product := self.products.get(request["product_id"])):
            return {"outcome": "unknown_product"}
        covered = (
            request["quantity"] is not None
            and product["current_stock"] >= request["quantity"]
        )
        return {
            "outcome": "in_stock" if covered else "needs_production",
            "unit_price": self.cost(product["id"]) * 1.4,
        }

    def place_order(self, request: dict) -> dict:
        quantity = request["quantity"]
        day = request["sent_at"].date()
        if not (product := self.products.get(request["product_id"])):
            return {"outcome": "unknown_product"}
        if request["customer_id"] not in self.tables["customers"]:
            return {"outcome": "unknown_customer"}
        if _has_invalid_discount(request):
            return {"outcome": "invalid_discount"}
        if quantity is None or quantity < 1:
            return {"outcome": "invalid_quantity"}
        if shortfall := max(quantity - product["current_stock"], 0):
            if (
                self.load(day) + shortfall * product["production_time_hours"]
                > self.capacity
            ):
                return {"outcome": "capacity_exceeded"}
            self.insert(
                "company_orders",
                product_id=product["id"],
                quantity=shortfall,
                order_date=day,
            )
        product["current_stock"] += shortfall - quantity
        self.moved["units_ordered"][product["id"]] += quantity
        order_id = self.insert(
            "customer_orders", customer_id=request["customer_id"], order_date=day
        )
        line = {"order_id": order_id, "unit_price": self.price(product["id"])}
        self.insert(
            "order_details",
            product_id=product["id"],
            quantity=quantity,
            discount=request["discount"],
            **line,
        )
        outcome = "production_ordered" if shortfall else "from_stock"
        stock = {"shortfall": shortfall, "stock_after": product["current_stock"]}
        return line | stock | {"outcome": outcome, "new_id": order_id}

    def complete_production(self, request: dict) -> dict:
        if not (
            order := self.tables["company_orders"].pop(
                request["company_order_id"], None
            )
        ):
            return {"outcome": "ignored"}
        result = {
            "outcome": "completed",
            "product_id": order["product_id"],
            "quantity": order["quantity"],
        }
        if product := self.products.get(order["product_id"]):
            product["current_stock"] += order["quantity"]
            self.moved["units_completed"][product["id"]] += order["quantity"]
            result["stock_after"] = product["current_stock"]
        return result

    def remove_order(self, order_id: int) -> dict:
        order = self.tables["customer_orders"].pop(order_id)
        if order["payment"] is not None:
            self.retained_payments.append({"order_id": order_id, **order["payment"]})
        return order

    def cancel_order(self, request: dict) -> dict:
        if (order_id := request["order_id"]) not in self.tables["customer_orders"]:
            return {"order_id": order_id, "outcome": "unknown_order"}
        lines = self.where("order_details", "order_id", order_id)
        units = 0
        for line in lines:
            del self.tables["order_details"][line["id"]]
            if product := self.products.get(line["product_id"]):
                product["current_stock"] += line["quantity"]
                self.moved["units_returned"][product["id"]] += line["quantity"]
                units += line["quantity"]
        return {
            "order_id": order_id,
            "outcome": "cancelled",
            "lines_deleted": len(lines),
            "units_returned": units,
            "shipment_deleted": self.remove_order(order_id)["shipment_id"] is not None,
        }

    def register_customer(self, request: dict) -> dict:
        sent = request["new_customer"] or {"email": None, "postal_code": None}
        required = [value for name, value in sent.items() if name != "postal_code"]
        if (
            None in required
            or max(map(len, required)) > 255
            or len(sent["postal_code"] or "") > 20
        ):
            return {"outcome": "invalid_field", "email": sent["email"]}
        if any(
            _normalize_key(customer["email"]) == _normalize_key(sent["email"])
            for customer in self.tables["customers"].values()
        ):
            return {"outcome": "duplicate_email", "email": sent["email"]}
        customer_id = self.insert("customers", **sent)
        ids = {
            "customer_id": customer_id,
            "address_id": self.insert("addresses", customer_id=customer_id, **sent),
        }
        return ids | {
            "outcome": "registered",
            "email": sent["email"],
            "new_id": customer_id,
        }

    def add_product(self, request: dict) -> dict:
        sent = request["new_product"] or {"category_name": None}
        categories = self.tables["categories"].values()
        matches = [
            row["id"]
            for row in categories
            if _normalize_key(row["category_name"])
            == _normalize_key(sent["category_name"])
        ]
        if not matches:
            return {"outcome": "unknown_category"}
        if None in sent.values() or len(sent["product_name"]) > 255:
            return {"outcome": "invalid_field"}
        given = {"category_id": min(matches), "current_stock": 0, "margin": 1.4}
        product_id = self.insert("products", **sent, **given)
        return given | {
            "outcome": "added",
            "product_id": product_id,
            "new_id": product_id,
        }

    def update_product(self, request: dict) -> dict:
        if not (product := self.products.get(request["product_id"])):
            return {"product_id": request["product_id"], "outcome": "unknown_product"}
        listed = request["column_names"] or []
        assigned = {
            name: request[name]
            for name in ("labor_price", "current_stock")
            if name in listed
        }
        old_price = product["labor_price"]
        if None in assigned.values():
            outcome = "missing_value"
        elif (product | assigned)["current_stock"] < 0:
            outcome = "negative_stock"
        elif (
            "labor_price" in assigned
            and not old_price * 0.1 <= assigned["labor_price"] <= old_price * 2.0
        ):
            outcome = "price_out_of_band"
        else:
            outcome = "updated"
            product.update(assigned)
        return product | {"product_id": product["id"], "outcome": outcome}

    def update_component(self, request: dict) -> dict:
        if not (component := self.tables["components"].get(request["component_id"])):
            return {"outcome": "unknown_component"}
        if (
            "unit_price" not in (request["column_names"] or [])
            or request["unit_price"] is None
        ):
            return {"outcome": "missing_value"}
        component["unit_price"] = request["unit_price"]
        return {"outcome": "updated"}

    def delete_row(self, request: dict) -> dict:
        table = request["object_name"]
        if not (row := self.tables[table].get(request[KEY_NAMES[table]])):
            return {"outcome": "absent"}
        children = any(
            self.where(key.table, key.column, row["id"])
            for key in FOREIGN_KEYS
            if key.parent == table
        )
        if children or row.get("shipment_id") is not None:
            return {"outcome": "in_use"}
        if table == "customer_orders":
            self.remove_order(row["id"])
        else:
            del self.tables[table][row["id"]]
        return {"outcome": "deleted"}

    def insert_lines(self, requests: list[dict]) -> list[dict]:
        defaults = {"quantity": 1, "unit_price": 0.0, "discount": 0}
        lines = [
            {"order_id": row["order_id"], "product_id": row["product_id"]}
            | {
                name: row[name] if name in (row["column_names"] or []) else value
                for name, value in defaults.items()
            }
            for row in requests
        ]
        orders = {line["order_id"] for line in lines}
        stored = [
            line
            for order in orders
            for line in self.where("order_details", "order_id", order)
        ]
        held = Counter(
            (line["order_id"], line["product_id"]) for line in lines + stored
        )
        faults = [self._line_fault(line, held) for line in lines]
        if any(faults):
            return [{"outcome": fault or "rolled_back"} for fault in faults]
        for line in lines:
            line["unit_price"] = line["unit_price"] or self.price(line["product_id"])
        return [
            line
            | {"outcome": "inserted", "new_id": self.insert("order_details", **line)}
            for line in lines
        ]

    def _line_fault(self, line: dict, held: Counter) -> str | None:
        if line["quantity"] is None or line["unit_price"] is None:
            return "missing_value"
        if line["order_id"] not in self.tables["customer_orders"]:
            return "unknown_order"
        if line["product_id"] not in self.products:
            return "unknown_product"
        if held[line["order_id"], line["product_id"]] > 1:
            return "duplicate_line"
        if _has_invalid_discount(line):
            return "invalid_discount"
        return "invalid_quantity" if line["quantity"] < 1 else None

    def delete_categories(self, requests: list[dict]) -> list[dict]:
        categories = self.tables["categories"]
        named = [row["category_id"] for row in requests]
        in_use = {
            key
            for key in named
            if key in categories and self.where("products", "category_id", key)
        }
        if in_use:
            return [
                {
                    "category_id": key,
                    "outcome": "in_use" if key in in_use else "rolled_back",
                }
                for key in named
            ]
        return [
            {
                "category_id": key,
                "outcome": "deleted" if categories.pop(key, None) else "absent",
            }
            for key in named
        ]
