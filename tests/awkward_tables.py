"""Small input tables sampled from a few edge-case values, so that ties, nulls and boundary conditions are common.

All data is synthetic, including the names, emails, card digits and chat messages. Only the tables' guaranteed
constraints are enforced: their keys, and that rows with the same key are exact duplicates.
"""

import json
import random
import uuid
from datetime import date, timedelta
from pathlib import Path

from aislewise.schemas import CATEGORIES, EVENT_TYPES, LANDING_SCHEMAS, OFFER_TYPES
from tests.support import ago, write_source_file

FILES_PER_TABLE = 3

CUSTOMERS = ["", "c1 ", "é", "😀", "Ａ", *(f"c{i}" for i in range(1, 26))]
PRODUCTS = ["", "😀", "Ａ", *(f"p{i}" for i in range(1, 13))]
WORDS = [
    *(category.lower() for category in CATEGORIES),
    "style",
    "casual",
    "summer",
    "wool",
    "30",
]

_CATEGORIES = [*CATEGORIES, "Denim", "Denim", "denim", "Denim ", "", None]
_TEXTS = [
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "\0",
    " padded ",
    "#",
    '"',
    "ünï😀",
    "",
    None,
]
_AMOUNTS = [None, 0.0, 9.99, 10.25, 19.98, 299.99, 1234.5, -9.99]
_NAMES = [
    "Ann",
    "ANN ",
    "Aaron",
    "Anna",
    "Lena Vo",
    "Renévo",
    "a\\b",
    "a.c",
    "100%",
    "😀x",
    "",
    None,
]
_ROLES = [
    None,
    [],
    [None],
    ["marketing_role"],
    ["support_role"],
    [None, "marketing_role"],
    ["Marketing_Role"],
]

# The jobs' window boundaries, in hours before the snapshot, and offsets around them.
_BOUNDARIES = [
    -48,
    0,
    0.5,
    1,
    12,
    24,
    36,
    48,
    156,
    168,
    180,
    204,
    228,
    324,
    336,
    504,
    720,
    1440,
    2160,
]
_OFFSETS_MICROS = [0, 0, 0, 1, -1, 500_000, -1_800_000_000, -1_800_000_001]

_FIELDS = {
    "string": ["a", "0042", '"x,y"', '"say ""hi"""', "", '""', " b ", "c\\", "é"],
    "array<string>": ["a|b", "a||a|", "", '"x,|y"'],
    "int": [
        "7",
        "-3",
        "007",
        "",
        "7",
        "7",
        "2147483647",
        "2147483648",
        "+1",
        "1.0",
        " 1",
    ],
    "double": ["1.5", "-2", '"3.25"', "", "1.5", "1.5", "1e3", ".5", "5.", "NaN"],
    "date": ["2024-01-02", "2024-02-29", "", "2023-12-31", "2023-02-29", "2024-1-2"],
    "timestamp": [
        *[
            "2024-01-02T03:04:05",
            "2024-03-10T02:30:00.5",
            "2024-01-02T03:04:05.123456",
            "",
        ]
        * 2,
        *[
            "2024-01-02T24:00:00",
            "2024-01-02 03:04:05",
            "2024-01-02T03:04:05.1234567",
            "2024-01-02T03:04:05Z",
        ],
    ],
}


def write_edge_case_tables(source: Path, seed: int = 1) -> None:
    """Write all input tables, with each table's rows shuffled and split across several files."""
    generator = _RandomDataGenerator(seed)
    for name, rows in generator.tables().items():
        generator.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            write_source_file(source, name, *rows[file_index::FILES_PER_TABLE])


class _RandomDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        offers = [self.offer() for _ in range(150)]
        events = {
            (row["event_id"], row["landed_at"]): row
            for row in (self.event() for _ in range(900))
        }
        return {
            "token_vectors": [
                {"token": word, "embedding": self.embedding()} for word in WORDS
            ],
            "products": [self.product(product_id) for product_id in PRODUCTS],
            "customer_profiles": [
                self.profile(customer_id) for customer_id in CUSTOMERS
            ],
            "clickstream_events": self.with_copies(list(events.values())),
            "purchase_history": self.with_copies(
                [self.purchase(i) for i in range(400)]
            ),
            "product_changes": self.with_copies([self.change(i) for i in range(30)]),
            "personalized_offers": offers,
            "offer_inserts": [self.insert(i, offers) for i in range(120)],
            "session_writes": [self.write(i) for i in range(120)],
            "assistant_calls": self.with_copies([self.call(i) for i in range(60)]),
            "portal_lookups": [self.lookup(i) for i in range(200)],
            "landing_lines": self.lines(),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def time(self, optional: bool = True):
        if optional and self.random() < 0.05:
            return None
        return ago(hours=self.choice(_BOUNDARIES)) + timedelta(
            microseconds=self.choice(_OFFSETS_MICROS)
        )

    def customer(self):
        return self.choice(
            [
                "c1",
                self.choice([*CUSTOMERS, None, None, None, "unknown"]),
                self.choice(CUSTOMERS),
            ]
        )

    def product_id(self):
        return self.choice(
            [
                "p1",
                self.choice([*PRODUCTS, None, None, None, "unknown"]),
                self.choice(PRODUCTS),
            ]
        )

    def embedding(self) -> list[float]:
        return [self.randint(-256, 256) / 256 for _ in range(32)]

    def phrase(self):
        if self.random() < 0.25:
            return self.choice(_TEXTS)
        words = self.choices([*WORDS, "DENIM", "unheard"], k=self.randint(1, 3))
        return self.choice([" ", "  ", ", ", "é"]).join(words)

    def product(self, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "name": self.choice(["Jeans", *_TEXTS]),
            "category": self.choice(_CATEGORIES),
            "price": self.choice(_AMOUNTS),
            "brand": self.choice(["A", "B", None]),
            "description": self.choice(["casual denim", self.phrase(), self.phrase()]),
            "tags": self.choice([None, [], ["a", None, "b,c"], [""], ["", ""]]),
            "created_at": self.time(),
        }

    def profile(self, customer_id: str) -> dict:
        return {
            "customer_id": customer_id,
            "first_name": self.choice(
                ["ann", self.choice(_NAMES), self.choice(_NAMES)]
            ),
            "last_name": self.choice(["Mann", self.choice(_NAMES)]),
            "email": self.choice(
                [
                    None,
                    " ",
                    f"{self.randint(1, 8)}@x.example",
                    f" {self.randint(1, 8)}@X.example",
                ]
            ),
            "credit_card_last4": self.choice([None, "", "0042", "0042"]),
            "loyalty_tier": self.choice(["Gold", "gold", "", None]),
            "loyalty_points": self.choice([None, -1234, 0, 50_000, 2**31 - 1]),
            "ltv_score": self.choice(
                [None, -1.0, 0.25, 70.0, 70.01, 99.95, 1234.56, self.uniform(70, 2000)]
            ),
            "preferred_categories": self.choice(
                [None, self.choices(_CATEGORIES, k=self.randint(0, 6))] * 2
            ),
            "last_purchase_date": self.choice(
                [None, date(2024, 1, 1), date(2023, 12, 31), date(2023, 1, 1)]
            ),
            "created_at": self.time(),
        }

    def event(self) -> dict:
        return {
            "event_id": f"e{self.randint(1, 1500)}",
            "session_id": self.choice(
                [None, "", "s1", *(f"s{self.randint(1, 150)}" for _ in range(4))]
            ),
            "customer_id": self.choice([None, *(self.customer() for _ in range(4))]),
            "product_id": self.product_id(),
            "event_type": self.choice([*EVENT_TYPES, *EVENT_TYPES, "Search", None]),
            "search_term": self.phrase(),
            "category": self.choice(_CATEGORIES),
            "event_time": self.time(),
            "device_type": self.choice(["mobile", "tv", None]),
            "referrer": self.choice(["ad", "", None]),
            "landed_at": self.time(optional=False),
        }

    def purchase(self, index: int) -> dict:
        return {
            "transaction_id": f"t{index}",
            "customer_id": self.customer(),
            "product_id": self.product_id(),
            "quantity": self.choice([None, 0, 1, 2, 2**31 - 1]),
            "unit_price": self.choice(_AMOUNTS),
            "total_amount": self.choice(_AMOUNTS),
            "purchase_date": self.time(),
            "channel": self.choice(["web", *_TEXTS]),
        }

    def change(self, change_id: int) -> dict:
        change_type = self.choice(
            ["insert", "update_preimage", "update_postimage", "delete", "other"]
        )
        row = self.product(self.choice([*PRODUCTS, "new1", "new2"]))
        return {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": self.time(optional=False),
            **row,
        }

    def offer(self) -> dict:
        return {
            "offer_id": str(uuid.UUID(int=self.getrandbits(128))),
            "customer_id": self.customer() or "",
            "offer_code": self.choice(["DENIM20", "TOPS20", "denim20", "20"]),
            "product_id": self.product_id(),
            "relevance_score": self.choice([None, 0.0, 0.5, 0.5, 1.5]),
            "offer_type": self.choice(OFFER_TYPES),
            "discount_pct": self.choice([None, 0, 50]),
            "expires_at": self.choice([ago(hours=-48), self.time(optional=False)]),
            "created_at": self.time(optional=False),
            "session_id": self.choice(_TEXTS),
        }

    def insert(self, insert_id: int, existing_offers: list[dict]) -> dict:
        duplicate_id = str(uuid.UUID(int=0xABC + self.randint(0, 3)))
        overrides = [
            *(
                {"offer_id": value}
                for value in (
                    None,
                    "short",
                    duplicate_id,
                    duplicate_id.upper(),
                    f"{duplicate_id}\n",
                )
            ),
            {"offer_id": self.choice(existing_offers)["offer_id"].upper()},
            *({"customer_id": value} for value in (None, "😀" * 50, "x" * 51)),
            *({"offer_type": value} for value in ("Discount", "x" * 21)),
            *({"discount_pct": value} for value in (-1, 51)),
            {"created_at": None},
            {},
        ]
        unset_columns = self.sample(
            [
                "offer_id",
                "relevance_score",
                "discount_pct",
                "created_at",
                "customer_id",
                None,
            ],
            3,
        )
        metadata = {
            "insert_id": insert_id,
            "received_at": self.time(optional=False),
            "unset_columns": unset_columns,
        }
        return {**self.offer(), **self.choice(overrides), **metadata}

    def write(self, write_id: int) -> dict:
        json_values = [
            None,
            "[]",
            "{}",
            "null",
            '"[1]"',
            " [1, null] ",
            '{"category": "Tops"}',
        ]
        malformed_json = ["", "[", "[] x", "['a']"]
        cart = '[{"quantity":2,"price":1.5}, {"quantity":"2","price":1}, {"price":3}, {"quantity":1e1,"price":2}]'
        snapshots = [
            '[{"category": "Denim"}, {"category": "Tops"}]',
            '[{"category": 5}]',
            '[{}, {"category": "x"}]',
        ]
        return {
            "write_id": write_id,
            "received_at": self.time(optional=False),
            "session_id": self.choice(
                [None, "", "x" * 101, *(f"w{self.randint(1, 20)}" for _ in range(12))]
            ),
            "customer_id": self.customer(),
            "last_seen": self.choice([None, ago(hours=1), ago(hours=1), ago(hours=2)]),
            "current_category": self.choice([*_CATEGORIES, "x" * 51]),
            "cart_items": self.choice(
                [*json_values, *[cart] * 5, self.choice(malformed_json)]
            ),
            "intent_snapshot": self.choice(
                [*json_values, *snapshots * 2, self.choice(malformed_json)]
            ),
            "unset_columns": self.sample(
                ["last_seen", "cart_items", "intent_snapshot", "session_id"], 2
            ),
        }

    def call(self, call_id: int) -> dict:
        user_message = {
            "role": "user",
            "content": self.choice(["", "\t", "\u00a0"])
            + self.choice(CUSTOMERS)
            + "\n",
        }
        other_messages = [
            {"role": "system", "content": "hello"},
            {"role": "User", "content": "c2"},
        ]
        malformed_messages = [
            {"role": "user", "content": 5},
            {"role": "user"},
            "text",
            None,
        ]
        messages = self.choices(
            [
                user_message,
                user_message,
                *other_messages,
                self.choice(malformed_messages),
            ],
            k=self.randint(0, 3),
        )
        request = json.dumps({"input": messages})
        texts = [{"text": self.answer()} for _ in range(self.randint(0, 2))]
        response = json.dumps(
            {
                "output": [
                    {"content": texts},
                    {},
                    {"content": [{"text": self.answer()}, {}]},
                ]
            }
        )
        return {
            "call_id": call_id,
            "called_at": self.time(optional=False),
            "request_body": self.choice(
                [
                    *[request] * 12,
                    request + "x",
                    request[:-1],
                    "[]",
                    '{"input": {}}',
                    "{}",
                ]
            ),
            "status_code": self.choice([200, 200, 200, 500]),
            "response_body": self.choice([*[response] * 8, response[:-2], "{}", None]),
        }

    def answer(self):
        items = [
            {
                "product_id": self.product_id(),
                "name": self.choice(["Jeans", None, 7]),
                "price": price,
            }
            for price in self.choices(
                [*_AMOUNTS, 10, "9.99", True], k=self.choice([0, 2, 5])
            )
        ]
        recommended_products = self.choice(
            [items, items, items, [*items, None, 3], {}, "none"]
        )
        valid_json = json.dumps(
            {
                "recommended_products": recommended_products,
                "reasoning": self.choice(["why", 1, None]),
            }
        )
        return self.choice(
            [
                *[valid_json] * 8,
                f"```{valid_json}```",
                f"{valid_json} ok",
                valid_json[:-1],
                "[1]",
                "prose",
                "",
                5,
            ]
        )

    def lookup(self, lookup_id: int) -> dict:
        patterns = [
            "an",
            "N",
            "a_n",
            "%",
            "_",
            "____",
            "%_____%",
            "a%n%",
            "*",
            "**_*",
            "\\",
            ".",
            "_x",
            "É",
            "nn m",
        ]
        search_by = self.choice(["id", "name", "name", "Name"])
        search_texts = (
            [f"\u2003{self.choice(CUSTOMERS)}\t", "C1", " "]
            if search_by == "id"
            else [*patterns, *_NAMES]
        )
        return {
            "lookup_id": lookup_id,
            "looked_up_at": self.time(optional=False),
            "search_by": search_by,
            "search_text": self.choice(search_texts),
            "caller_roles": self.choice(_ROLES),
        }

    def lines(self) -> list[dict]:
        lines = []
        for dataset, schema in [
            *LANDING_SCHEMAS.items(),
            ("other", LANDING_SCHEMAS["products"]),
        ]:
            header = ",".join(schema.names)
            for line_no in range(1, 61):
                text = ",".join(
                    self.choice(_FIELDS[field.dataType.simpleString()])
                    for field in schema
                )
                malformed_lines = [
                    "",
                    " ",
                    header,
                    f"{text},",
                    f'"{text}',
                    f'x"{text}',
                    f'"a"b{text}',
                    text.partition(",")[2],
                ]
                text = (
                    header
                    if line_no == 1
                    else self.choice([text, text, text, self.choice(malformed_lines)])
                )
                location = {
                    "dataset": dataset,
                    "file_name": f"{dataset}.csv",
                    "line_no": line_no,
                }
                lines.append({"line_id": len(lines), **location, "line_text": text})
        return lines
