"""Generate a small warehouse of edge cases: ties, duplicates, skewed keys and unusual text.

All names, ids and corrupted values are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from ordermill import schemas
from ordermill.entities import ENTITIES

_NAMES = [
    "Ann",
    "ann",
    "Anne",
    "Anna",
    "Bo",
    "B",
    "Zoë",
    "Zoe",
    "😀x",
    "￮x",
    'Q "R", S\\',
]
_STORED_ONLY_NAMES = ["two\nlines", "a\r\nb", " padded ", "", "NULL", "#1"]
_REGIONS = ["NORTH", "SOUTH", "ÎLE"]
_CATEGORIES = ["Toys", "toys", "Café", "Home & Living"]
_BAD_TEXT = [None, "", "  ", "n/a", "7\t", "1_000", "9" * 20]
_DATE_LAYOUTS = [
    "{0:%Y-%m-%d}",
    "{0.month}/{0.day}/{0.year}",
    "{0:%d-%b-%Y}",
    " {0:%Y-%m-%d} ",
]
_BAD_JSON = [
    "{}",
    "[]",
    '[{"order_id":"3"}]',
    "7",
    "",
    '{"order_id":"3"',
    '{"order_id":"3"} x',
]
_FILE_NAMES = [
    "a.csv",
    "b c.csv",
    "_d+e%20.csv",
    "é:1.csv",
    "f.csv.gz",
    ".g",
    "x=[y]*.csv",
]


class _RowFactory:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, max_key):
        """Return a random key from -1 to ``max_key``, using hot key 1 a third of the time."""
        return 1 if self.random.random() < 1 / 3 else self.random.randint(-1, max_key)

    def day(self):
        start = self.pick([date(2022, 11, 20), date(2023, 3, 1), date(2023, 12, 10)])
        return start + timedelta(self.pick([0, 0, 1, 2, 9, 30, 31, 39, 61, 70]))

    def moment(self):
        hours = self.pick([0, 0, 1, 24, 60, 96, 133, 200, 2_000, 3_000, 6_000])
        start = datetime(2023, 12, 31, 6)
        return start + timedelta(
            hours=hours, microseconds=self.pick([0, 0, 0, 1, 999_999])
        )

    def amount(self):
        return self.pick(
            ["0.00", "0.01", "0.05", "9.99", "10.00", "10.00", "30.01", "2500.00"]
        )

    def spelled(self, number):
        return self.pick(["{}"] * 6 + ["{:03}", " {} ", "{}.0", "{:+}", "{}e0"]).format(
            number
        )

    def soiled(self, fields):
        return [
            self.pick(_BAD_TEXT) if self.random.random() < 0.04 else text
            for text in fields
        ]

    def padded(self, text):
        return self.pick(["{}", "{}", "{}", " {}  ", "{}\t"]).format(text)

    def raw_fields(self, folder):
        if folder == "orders":
            ids = [self.spelled(self.key(max_key)) for max_key in (260, 45, 25)]
            order_date = self.pick(_DATE_LAYOUTS).format(self.day())
            quantity = self.pick(["1", "1", "2", "2.5", "3", "0.4", "-1"])
            amount = self.pick([self.amount()] * 5 + ["10.005", "-0.004", "-1", "1e10"])
            return self.soiled([*ids, order_date, quantity, amount])
        max_key, attribute_values = (
            (42, ["north", *_REGIONS]) if folder == "customers" else (23, _CATEGORIES)
        )
        text_fields = [
            self.padded(self.pick(choices)) for choices in (_NAMES, attribute_values)
        ]
        return self.soiled([self.spelled(self.key(max_key)), *text_fields])

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 4)
        )
        self.random.shuffle(rows)
        return rows

    def raw(self, folder, count):
        def make_row():
            return [*self.raw_fields(folder), self.pick(_FILE_NAMES), self.moment()]

        return self.with_copies([make_row() for _ in range(count)])

    def versions(self, count, attribute_values):
        return self.with_copies(
            [
                [
                    self.key(count),
                    self.pick(_NAMES),
                    self.pick(attribute_values),
                    self.pick([1, 2, 5]),
                ]
                for _ in range(count)
            ]
        )

    def dimension(self, count, attribute_values):
        natural_ids = self.random.sample(range(-1, count + 5), count)
        names = _NAMES + _STORED_ONLY_NAMES
        return [
            [
                surrogate_key,
                natural_id,
                self.pick(names),
                self.pick(attribute_values),
                self.moment(),
            ]
            for surrogate_key, natural_id in enumerate(natural_ids, start=1)
        ]

    def order(self, max_order_id, max_customer_id, max_product_id):
        quantity = self.pick([1, 1, 2, 2, 3, 7, 0, -1])
        amount = self.amount()
        keys = [
            self.key(max_key)
            for max_key in (max_order_id, max_customer_id, max_product_id)
        ]
        return [*keys, self.day(), quantity, self.pick([amount] * 12 + ["-0.05"])]

    def feed_lines(self):
        lines = [["x.csv", "returns", 1, "a,b", datetime(2020, 1, 1)]]
        for feed in ENTITIES:
            header = ",".join(feed.fields)
            bom_header = "\ufeff" + header.upper()
            first_lines = [header, bom_header, "", "  ", "1,2,3", "1,2,3,4,5,6", header]
            sizes = [30, 30, 9, 9, 9, 9, 0]
            for file_name, first_line, size in zip(
                _FILE_NAMES, first_lines, sizes, strict=True
            ):
                body = [self.feed_line(feed.folder) for _ in range(size)]
                arrival_time = datetime(
                    2024, 12, self.pick([29, 31]), self.pick([0, 3])
                )
                for index, text in enumerate([first_line, *body]):
                    seen_at = arrival_time - timedelta(hours=index % 2)
                    lines.append([file_name, feed.folder, 3 + 2 * index, text, seen_at])
        self.random.shuffle(lines)
        return lines

    def feed_line(self, folder):
        line = ",".join(
            "NULL" if text is None else text for text in self.raw_fields(folder)
        )
        return self.pick(
            [line] * 15 + ["", f"{line},", f"{line}\r", line.replace(",", ";")]
        )

    def reject(self, index):
        feed = self.pick(ENTITIES)
        fields = dict(zip(feed.fields, self.raw_fields(feed.folder), strict=True))
        fields[self.pick(list(fields))] = self.pick([*_BAD_TEXT, 3, True, {"a": 1}])
        raw_data = self.pick(
            [json.dumps(fields), json.dumps(fields), self.pick(_BAD_JSON)]
        )
        source = self.pick([feed.source_table] * 9 + [feed.raw.name])
        return [f"r{index}", source, raw_data, feed.reject_reason, self.moment()]

    def run(self, index):
        layer = self.pick(["CUSTOMERS_STAGING", "ORDERS_STAGING", "CORE", "core"])
        status = self.pick(["SUCCESS", "SUCCESS", "FAILED", "success"])
        counters = [self.pick([None, 0, 1234567]) for _ in range(2)]
        start = self.moment()
        end = start + timedelta(seconds=self.pick([0, 1.5, 3_000]))
        return [
            f"u{index}",
            layer,
            status,
            *counters,
            self.pick([None, "x\ny"]),
            start,
            end,
        ]


def generate_edge_case_tables(seed):
    """Return generated rows for every base table, keyed by table spec."""
    factory = _RowFactory(seed)
    load_timestamps = [
        datetime(2023, 3, 2),
        datetime(2023, 12, 1),
        datetime(2024, 1, 1, 6),
    ]
    facts = [
        [*factory.order(150, 33, 17), factory.pick(load_timestamps)] for _ in range(400)
    ]
    return {
        schemas.FEED_LINES: factory.feed_lines(),
        schemas.CUSTOMERS_RAW: factory.raw("customers", 100),
        schemas.PRODUCTS_RAW: factory.raw("products", 60),
        schemas.ORDERS_RAW: factory.raw("orders", 500),
        schemas.CUSTOMERS_STG: factory.versions(40, _REGIONS),
        schemas.PRODUCTS_STG: factory.versions(22, _CATEGORIES),
        schemas.ORDERS_STG: factory.with_copies(
            [factory.order(220, 45, 25) for _ in range(120)]
        ),
        schemas.DIM_CUSTOMER: factory.dimension(30, _REGIONS),
        schemas.DIM_PRODUCT: factory.dimension(15, _CATEGORIES),
        schemas.FACT_ORDER: factory.with_copies(facts),
        schemas.REJECTED_RECORDS: [factory.reject(index) for index in range(200)],
        schemas.RUN_LOG: [factory.run(index) for index in range(300)],
    }
