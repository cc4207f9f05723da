"""Edge-case data for a small retail chain: nulls, ties, duplicates, orphaned IDs and hot keys.

All names, contact details and user input are synthetic.
"""

import random
from datetime import date, datetime, timedelta

LARGE_ID = 9_000_000_000
STORE_IDS = [-1, 1, 2, 3, 4, 5, 6, 7, LARGE_ID]
MEMBER_IDS = [*range(1, 25), LARGE_ID]
PRODUCT_IDS = [*range(1, 26), LARGE_ID]
SUPPLIER_IDS = [1, 2, 3, 4, LARGE_ID]
UNKNOWN_ID = 404

NAMES = [
    "Milk",
    "oat MILK",
    "Ｍilk",
    "우유",
    "100% juice",
    "a_b\\c",
    "Éclair",
    "tea\ncup",
    "",
    None,
]
KEYWORDS = [
    "milk",
    "MILK",
    "m_lk",
    "",
    "%",
    "____",
    "0%j",
    "\\",
    "a_c",
    "é",
    "É",
    "우",
    ".*",
    None,
]
HOURS = ["00:00", "23:59", "02:30", "07:00", "22:00", "24:00", "7:00", "07:00\n", None]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    " 2\t",
    "+3",
    "　1",
    "007",
    "",
    "1.5",
    "２",
    "1 2",
    "9" * 16,
    None,
]
STATUSES = [
    "ORDERED",
    "PARTIAL",
    "FULFILLED",
    "CANCELLED",
    " partial\r\n",
    "LOST",
    None,
]
AMOUNTS = ["100.00", "100.00", "150.50", "2000.00", "0.00", "-1.00"]


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _pick_skewed_id(rng: random.Random, ids: list):
    """Pick a random ID, returning `ids[1]` about half the time to create a hot key."""
    return ids[1] if rng.random() < 0.5 else rng.choice(ids)


def _random_timestamp(rng: random.Random) -> datetime:
    day_offset = rng.choice(
        [0, 0, 1, -14, -13, 15, rng.randint(-110, 14), rng.randint(-110, 14)]
    )
    return datetime(2025, 3, 9) + timedelta(
        day_offset, minutes=30 * rng.choice([0, 4, 5, 6, 14, 44, 47])
    )


def _generate_catalog(rng: random.Random) -> dict[str, list[dict]]:
    parent_ids = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 7,
        7: 6,
        8: UNKNOWN_ID,
        9: 9,
        None: 1,
    }

    def make_category() -> dict | None:
        category_id = rng.choice(list(parent_ids))
        name = rng.choice(["Dairy", "dairy", "", None])
        category = {
            "category_id": category_id,
            "category_name": name,
            "parent_category_id": parent_ids[category_id],
        }
        return _maybe_edge_case(rng, category, None)

    def make_product(product_id: int) -> dict:
        brand_name = rng.choice(["Zelvique", "Korvanthe", "zelvique", "Milky", None])
        brand = {"brand_id": rng.choice([1, 2, 3, None]), "brand_name": brand_name}
        expiration_date = rng.choice(
            [date(2025, 3, 1), date(2025, 3, 31), date(2025, 4, 1), None]
        )
        return {
            "product_id": product_id,
            "product_name": rng.choice(NAMES),
            "barcode": rng.choice(["01", "1", "", None, *[f"88{product_id}"] * 8]),
            "brand": _maybe_edge_case(rng, brand, None),
            "food_beverage": rng.choice([None, {"expiration_date": expiration_date}]),
            "daily_goods": rng.choice(
                [None, None, {"material": None}, {"material": "paper"}]
            ),
            "health": rng.choice([None, None, {"health_product_type": "mask"}]),
            "categories": _maybe_edge_case(
                rng, [make_category() for _ in range(rng.randint(0, 3))], None
            ),
        }

    return {
        "product": [make_product(product_id) for product_id in PRODUCT_IDS],
        "wholesaler": [
            {"supplier_id": supplier_id, "supplier_name": name, "brand_ids": brand_ids}
            for supplier_id, name, brand_ids in zip(
                SUPPLIER_IDS,
                ["Depot", "Depot", None, "Dock", ""],
                [[1, 1, 2], [3, None, UNKNOWN_ID, 405], [2], [], None],
            )
        ],
        "supplier_product": [
            {
                "supplier_id": supplier_id,
                "product_id": product_id,
                "supply_price": rng.choice(AMOUNTS),
            }
            for product_id in [*PRODUCT_IDS, UNKNOWN_ID]
            for supplier_id in rng.sample(
                [*SUPPLIER_IDS, UNKNOWN_ID], rng.randint(0, 5)
            )
        ],
    }


def _generate_stores_and_members(rng: random.Random) -> dict[str, list[dict]]:
    def make_consent_flag() -> str | None:
        return _maybe_edge_case(rng, rng.choice("YN"), "y", "", None)

    return {
        "chain_store": [
            {
                "store_id": store_id,
                "store_name": (
                    None if store_id == 3 else rng.choice(["Quay", "Gate", "gate"])
                ),
                "province": rng.choice(["North", "North", "South", None]),
                "city": rng.choice(["Port", None]),
                "opening_time": rng.choice(HOURS[:5]),
                "closing_time": closing_time,
            }
            for store_id, closing_time in zip(STORE_IDS, HOURS)
        ],
        "loyalty_member": [
            {
                "customer_id": customer_id,
                "customer_name": _maybe_edge_case(rng, "Member", None),
                "customer_phone": rng.choice(
                    [f"000-{rng.randint(0, 15)}", "none", None]
                ),
                "customer_email": rng.choice(
                    [f" M{rng.randint(1, 15)}@a.example", "m", None]
                ),
                "customer_birth_date": date(1990, 1, 1),
                "consent_phone": make_consent_flag(),
                "consent_email": make_consent_flag(),
                "consent_birthdate": make_consent_flag(),
            }
            for customer_id in MEMBER_IDS
        ],
        "inventory": [
            {
                "store_id": store_id,
                "product_id": product_id,
                "stock_quantity": rng.choice([-2, 0, 3, 5, 8, 20, 60]),
                "selling_price": rng.choice(AMOUNTS),
                "reorder_level": _maybe_edge_case(rng, 5, -1, 0),
                "reorder_quantity": _maybe_edge_case(rng, rng.choice([5, 10]), 0),
                "last_updated": _maybe_edge_case(rng, _random_timestamp(rng), None),
            }
            for store_id in [*STORE_IDS, UNKNOWN_ID]
            for product_id in [*PRODUCT_IDS, UNKNOWN_ID]
            if rng.random() < 0.75 or (store_id, product_id) == (1, 2)
        ],
    }


def _generate_sales(rng: random.Random) -> dict[str, list[dict]]:
    sales, sale_items = [], []
    for sale_id in [*range(1, 500), LARGE_ID]:
        sales.append(
            {
                "sale_id": sale_id,
                "sale_datetime": _random_timestamp(rng),
                "total_amount": _maybe_edge_case(
                    rng, rng.choice(["100.00", "301.00"]), "-5.00", None
                ),
                "store_id": _maybe_edge_case(
                    rng, _pick_skewed_id(rng, STORE_IDS), UNKNOWN_ID, None
                ),
                "customer_id": _maybe_edge_case(
                    rng,
                    rng.choice([_pick_skewed_id(rng, MEMBER_IDS), None]),
                    UNKNOWN_ID,
                ),
            }
        )
        product_ids = {
            _maybe_edge_case(rng, _pick_skewed_id(rng, PRODUCT_IDS), UNKNOWN_ID)
            for _ in range(rng.randint(0, 5))
        }
        sale_items += [
            {
                "sale_id": sale_id,
                "product_id": product_id,
                "quantity": _maybe_edge_case(rng, rng.randint(1, 3), 0, -2),
                "unit_price": _maybe_edge_case(
                    rng, rng.choice(AMOUNTS[:3]), "0.00", None
                ),
                "discount_amount": _maybe_edge_case(rng, "0.00", "0.01", "-1.00", None),
            }
            for product_id in sorted(product_ids)
        ]
    return {"sale": sales[5:], "sale_item": sale_items}


def _generate_orders(rng: random.Random) -> dict[str, list[dict]]:
    orders, order_items, receipt_items = [], [], []
    for po_id in range(1, 40):
        ordered_at = _random_timestamp(rng)
        orders.append(
            {
                "po_id": po_id,
                "order_datetime": ordered_at,
                "status": rng.choice(STATUSES),
                "store_id": _maybe_edge_case(
                    rng, _pick_skewed_id(rng, STORE_IDS), UNKNOWN_ID
                ),
                "supplier_id": _maybe_edge_case(
                    rng, _pick_skewed_id(rng, SUPPLIER_IDS[:4]), UNKNOWN_ID
                ),
            }
        )
        product_ids = sorted(
            {
                _pick_skewed_id(rng, [*PRODUCT_IDS, UNKNOWN_ID])
                for _ in range(rng.randint(0, 4))
            }
        )
        order_items += [
            {
                "po_id": po_id,
                "product_id": product_id,
                "order_quantity": _maybe_edge_case(rng, 12, 0, -6),
            }
            for product_id in product_ids
        ]
        for receipt_index in range(rng.choice([0, 1, 2, 6])):
            received_at = ordered_at + timedelta(hours=rng.choice([-5, 0, 24, 24, 61]))
            receipt_items += [
                {
                    "receipt_id": po_id * 10 + receipt_index,
                    "product_id": product_id,
                    "po_id": po_id,
                    "received_datetime": received_at,
                    "received_quantity": _maybe_edge_case(
                        rng, rng.choice([2, 6]), 0, -3
                    ),
                }
                for product_id in sorted({*product_ids, _maybe_edge_case(rng, 2, 3)})
            ]
    return {
        "purchase_order": orders[2:],
        "purchase_order_item": order_items,
        "stock_receipt_item": receipt_items,
    }
