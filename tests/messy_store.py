"""Generate a small synthetic store dataset whose logs exercise the edge cases their schemas allow.

Values cluster around business rule thresholds, every optional field is sometimes null, keys are skewed (one user and
one product account for a third of the rows), arrival order differs from offset order, and rows are stored out of order.
"""

from __future__ import annotations

import json
import random

from storepulse.sources.schemas import TOPIC_SCHEMAS
from tests.support import at, instant

USERS = [7] * 30 + list(range(1, 61)) + [-3]
PRODUCTS = (
    ["P-1"] * 20
    + [f"P-{n}" for n in range(2, 38)]
    + ["", "p-1", "007", "7", "Ü-1", "\U0001f45f", "Ａ"]
)
CATEGORIES = ["running"] * 5 + ["hiking"] * 3 + ["Running", "running ", "", "écru"]
PRICES = [
    0.0,
    -5.0,
    2.675,
    60.0,
    79.99,
    79.995,
    80.0,
    80.01,
    84.995,
    90.0,
    90.004,
    100.0,
    110.0,
    120.0,
    130.0,
    9999.5,
]
STOCKS = [-2, 0, 0, 0, 1, 2, 19, 20, 21, 49, 50, 120]
WORDS = [
    "light",
    "Trail",
    "ROAD",
    "grip",
    "soft",
    "café",
    "K\u212a",
    "2x",
    "wide-fit",
    '"quoted"',
    "back\\slash",
]
SENSITIVITIES = [
    "high",
    "medium",
    "low",
    "high",
    "medium",
    "low",
    "unknown",
    "HIGH",
    "Unknown",
    " low",
]
QUERIES = [
    f"{tier} {style} {category} shoe"
    for tier in ("budget", "mid-range", "premium")
    for style in ("versatile everyday", "trendy popular", "comfortable classic")
    for category in ("running", "hiking")
]
MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "17",
    '"ping"',
    "timed out",
    '{"ts": 1',
    '{"userid": 1} x',
    "{'a': 1}",
]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.one_of = self.random.choice

    def record(self, **choices) -> dict:
        return {
            name: None if self.random.random() < 0.07 else self.one_of(values)
            for name, values in choices.items()
        }

    def some(self, values: list, max_size: int) -> list:
        return [
            self.one_of(values + [None])
            for _ in range(self.random.randint(0, max_size))
        ]

    def phrase(self, max_words: int = 6) -> str:
        return " ".join(self.random.choices(WORDS, k=self.random.randint(0, max_words)))

    def time(self) -> int:
        # A 20-minute window around 06:00, with a few outliers on the next day and in 1970.
        minute = self.one_of(
            [self.random.randint(350, 370)] * 30 + [1790, 1805, -29_000_000]
        )
        return at(minute * 60) + self.one_of([0, 0, 1, 4_999, 5_000, 30_000, 59_999])

    def log(self, count: int, make_payload) -> list[dict]:
        payloads = [make_payload() for _ in range(count)]
        payloads += self.random.sample(payloads, count // 20)
        entries = [
            {
                "log_offset": 3 * n,
                "logged_at": instant(
                    21_000 + 15 * (n * 90 // count) + self.arrival_jitter()
                ),
            }
            | payload
            for n, payload in enumerate(payloads)
        ]
        return self.random.sample(entries, len(entries))

    def arrival_jitter(self) -> float:
        return self.one_of([0, 0, 0, 0.000001, 7, -300, 450])

    def click(self) -> dict:
        return self.record(
            event_id=[f"e{self.random.randrange(500)}"] * 2 + ["e0"],
            userid=USERS,
            session_id=["a", "a", "b", ""],
            event_type=["product_view"] * 4
            + ["search", "add_to_cart", "add_to_cart", "Product_View"],
            productid=PRODUCTS,
            category=CATEGORIES,
            query=[self.phrase(2), " Light\t grip\n", "ÉCRU", " "],
            ts=[self.time()],
        )

    def cart_update(self) -> dict:
        return self.record(
            order_id=range(50),
            userid=USERS + [99],
            productid=PRODUCTS + ["gone"],
            price=PRICES[:-1],
            action=["purchase"] * 4 + ["return", "PURCHASE"],
            ts=[self.time()],
        )

    def offer(self) -> dict:
        return self.record(
            name=[self.phrase(2), "two\r\nlines (wide)"],
            brand=WORDS,
            category=CATEGORIES,
            price=PRICES,
            sale_price=PRICES + [None] * 6,
            on_sale=[True, False],
            stock=STOCKS,
        )

    def inventory(self) -> dict:
        sizes = self.some([7, 8], 3)
        return self.offer() | self.record(
            productid=PRODUCTS, sizes_available=[sizes], updated_at=[self.time()]
        )

    def metadata(self) -> dict:
        return self.record(
            productid=PRODUCTS + ["unstocked"],
            name=[self.phrase(2)],
            description=[self.phrase()],
            attributes=[self.some(WORDS, 3)],
            avg_rating=[1.0, 4.5, 5.0],
            review_count=range(9),
            similar_products=[self.some(PRODUCTS[17:] + ["gone"], 3)],
            updated_at=[self.time()],
        )

    def user_profile(self) -> dict:
        count_fields = (
            "recent_page_views",
            "recent_searches",
            "recent_cart_adds",
            "total_orders",
        )
        return self.record(
            active_interest_category=CATEGORIES + ["unknown"],
            intent_window_minutes=[15],
            avg_order_price=PRICES + [114.99333333333334],
            price_sensitivity=SENSITIVITIES,
            updated_at=["2025-03-02 10:00:00.000"],
            **dict.fromkeys(count_fields, range(3)),
        )

    def product_profile(self) -> dict:
        return self.offer() | self.record(
            total_orders=range(4),
            demand_score=[0.0, 0.3, 0.30004, 0.30005, 0.0005, 2.0],
            stock_trend=["low", "medium", "high", "Low"],
            avg_rating=[0.0, 4.5],
            updated_at=["2025-03-02 10:00:00.000"],
        )

    def change(self, key_column: str, ids: list, make_payload) -> dict:
        is_tombstone = self.random.random() < 0.1
        return {key_column: self.one_of(ids), "tombstone": is_tombstone} | (
            {} if is_tombstone else make_payload()
        )

    def advice(self) -> dict:
        text = f"Product: A (b) ({self.one_of(PRODUCTS)})\nPrice: $79.99\nLive signal: x\nWhy this user: y\nStock: 3"
        malformed_texts = [
            text.replace("\n", "\r\n") + "\n\n",
            "Here you go:\n\n" + text,
            text.replace("Product: ", "**Product:** "),
            text.replace("$79.99", "$n/a\nPrice: $5"),
            text.replace(")\nPrice: $79.99", ") \nPrice: $79."),
            "Product: none\n" + text,
            "\n",
        ]
        agent_types = ["personalization"] * 5 + [
            "merchandising",
            "full_crew",
            "unknown",
        ]
        return self.record(
            userid=USERS + [99],
            agent_type=agent_types,
            recommendation=[text] * 14 + malformed_texts,
        )

    def tool_call(self, call_id: int) -> dict:
        tool = self.one_of(
            ["user_profile", "product_profile", "publish"]
            + ["qualified_catalog", "search"] * 2
        )
        return {
            "call_id": call_id,
            "called_at": instant(call_id + 0.999),
            "tool": tool,
        } | self.record(
            userid=USERS + [99],
            productid=PRODUCTS + ["P-1 "],
            price_sensitivity=SENSITIVITIES,
            avg_order_price=[
                "85",
                " 105.00 ",
                "79.995",
                "-3",
                "1e2",
                ".5",
                "20000",
                "$95",
                "88,50",
                "n/a",
                "",
                "NaN",
            ],
            category=CATEGORIES + ["skiing", ""],
            query=QUERIES + [self.phrase()] * 9 + ["zeros", "?!"],
            recommendation=["", 'two\n"lines" é'],
            agent_type=["", "kiosk"],
        )

    def message(self, index: int) -> dict:
        topic, make_payload = self.one_of(
            [
                *[
                    ("clickstream", self.click),
                    ("cart-updates", self.cart_update),
                    ("inventory", self.inventory),
                ]
                * 2,
                ("product-metadata", self.metadata),
                (
                    "live-user-profile",
                    lambda: self.record(userid=USERS) | self.user_profile(),
                ),
                (
                    "live-product-profile",
                    lambda: self.record(productid=PRODUCTS) | self.product_profile(),
                ),
                ("Clickstream", self.click),
            ]
        )
        payload = make_payload()
        if self.random.random() < 0.3:
            field = self.one_of(TOPIC_SCHEMAS[topic.lower()].names + ["extra"])
            payload[field] = self.one_of(
                ["007", "n/a", 7, 2**40, 1.5, True, "true", [], "[]", {"a": 1}]
            )
        if self.random.random() < 0.1:
            del payload[self.one_of(list(payload))]
        payload_json = json.dumps(
            payload,
            indent=self.one_of([None, 1]),
            ensure_ascii=self.one_of([True, False]),
        )
        return {
            "topic": topic,
            "log_partition": index % 2,
            "log_offset": index // 2 * 100,
            "logged_at": instant(index),
            "msg_key": "k",
            "msg_value": (
                payload_json
                if self.random.random() < 0.88
                else self.one_of(MALFORMED_MESSAGES)
            ),
        }

    def vector(self) -> list[float]:
        leading_dims = self.one_of(
            [[3, 0, 0], [6, 0, 0], [0, 0, 0]]
            + [[self.random.gauss(1, 0.6) for _ in range(3)]] * 12
        )
        return [float(value) for value in leading_dims] + [0.0] * 61


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    tool_calls = [generator.tool_call(call_id) for call_id in range(250)]
    messages = [generator.message(index) for index in range(700)]
    product_changelog = generator.log(
        200, lambda: generator.change("productid", PRODUCTS, generator.product_profile)
    )
    # Most vectors use their product's latest category, so that searches return eligible products.
    upserts = sorted(
        (row for row in product_changelog if not row["tombstone"]),
        key=lambda row: row["log_offset"],
    )
    latest_categories = {row["productid"]: row["category"] for row in upserts}
    return {
        "clickstream": generator.log(700, generator.click),
        "cart_updates": generator.log(200, generator.cart_update),
        "inventory": generator.log(200, generator.inventory),
        "product_metadata": generator.log(150, generator.metadata),
        "user_profile_log": generator.log(
            200, lambda: generator.change("userid", USERS, generator.user_profile)
        ),
        "product_profile_log": product_changelog,
        "recommendations": generator.log(150, generator.advice),
        "tool_calls": tool_calls + tool_calls[::9],
        "topic_log": messages + messages[::9],
        "product_vectors": [
            {"productid": productid, "embedding": generator.vector()}
            | generator.record(
                category=[latest_categories.get(productid)] * 60 + CATEGORIES
            )
            for productid in dict.fromkeys(PRODUCTS + ["gone"])
        ],
        "query_vectors": [
            {"query": query, "embedding": generator.vector()} for query in QUERIES[2:]
        ]
        + [{"query": "zeros", "embedding": [0.0] * 64}],
    }
