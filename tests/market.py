"""A small marketplace dataset with data quality issues. All IDs, locations, comments and malformed lines are synthetic.

Each table has a hot key with about a third of the rows, any business value may be null, and some rows are duplicated.
"""

import random
from datetime import datetime, timedelta

from tillhouse.deliveries import ALL_BATCH_IDS
from tillhouse.marketplace import ORDER_TIMES

BAD_AMOUNTS = [
    "",
    "n/a",
    "1,5",
    "¤ 3.20",
    " 7.10 ",
    "-4.05",
    "1025e-2",
    "+.5",
    "0",
    "123456789.01",
    "\t2.00",
]
BAD_INTEGERS = ["", "3.0", "2x", " 4 ", "+2", "05", "0", "10", "99999999999", "-1"]
BAD_TIMESTAMPS = [
    "",
    "pending",
    "24/04/2023",
    "2023-02-30 00:00:00",
    "2023-13-01",
    "2023-01-01 25:00:00",
]
TIMESTAMP_FORMATS = ["%F %T"] * 6 + [
    "%FT%T",
    "%FT%TZ",
    "%FT%T-03:00",
    "%F",
    "%F %T.250",
    " %F %T ",
]
STATUSES = [
    "created",
    "created",
    "approved",
    "shipped",
    "delivered",
    "delivered",
    "canceled",
    "unavailable",
    "SHIPPED",
]
CITIES = [
    " vel d'ORO-mai ",
    "vel d'oro-mai",
    "ÉPLE  morte",
    "\tkífai",
    "xum\u00a0bí",
    "",
    "1st ave",
]
STATES = ["qb", " QB ", "zu", "Xl\t"]
CATEGORIES = ["lampa", "LAMPA", "tapete", "", "unknown", "caixa", "sem_nome"]
ZIPS = ["01037", "1037", "20000", "20001", "30000", "40000", "50000", "60000", "99999"]
POINTS = [
    *[(-20, -100), (-20.5, -100.2), (-21, -101), (-30, -110)],
    *[(89.9, 10), (89.9, -170), (0, 179.9), (0, -179.9), (-120, 5)],
]
# Zip prefixes where a single outlier shifts the mean far away or outside the valid coordinate range.
OUTLIER_POINTS = {
    "70000": [(-25, -105), (-25.1, -105.1), (0, 0)],
    "80000": [(-26, -106), (-26.1, -106), (-900, -106)],
}
COMMENTS = [
    "",
    " ",
    "Ruim, RUIM!",
    'bom "demais"',
    "ótimo\nproduto\r\nbom",
    "жолу 📦 bom2ruim",
    "a\\b\tbom,\\",
    "123",
    "\r",
]

STAGED_HEADERS = [
    "order_id,order_item_id,product_id,seller_id,price,freight_value",
    "\ufeffORDER_ID, order_item_id ,seller_id,product_id,freight_value,price\r",
    '"order_id","price","price","","gift, note","Coupon"',
    'order_id,"order_item_id,product_id,seller_id,price,freight_value',
    "",
    "order_id,order_item_id,product_id,seller_id,price,freight_value,,order_id",
    "ship_by",
]
STAGED_LINES = [
    "o1,1,p1,s1,10.50,2",
    'o2,"2",p2,"s ""2"", ltd"," 3e2 ",\r',
    '\ufeffo3,2.0,"",,n/a,99999999999',
    "o4,1,p1",
    "o5,1,p1,s1,1,2,3,4",
    'o6,1,p"1,s1,1,2',
    'o7,1,"p1"x,s1,1,2',
    "",
    "\r",
    " ",
    "2023-02-01T10:00:00Z",
    '"' + 'x""' * 20_000 + '",1,,,,',
]


def generate_edge_case_dataset(seed=7, size=1):
    """Return rows keyed by table name, for use with `write_exports` and `write_landing`."""
    generator = _MarketplaceGenerator(seed, size)
    return {
        "category_translation": generator.dimension(8, generator.translation),
        "geolocation": generator.dimension(40, generator.point)
        + _geolocation_outlier_rows(),
        "sellers": generator.dimension(14 * size, lambda: generator.address("seller")),
        "customers": generator.dimension(
            36 * size, lambda: generator.address("customer")
        ),
        "products": generator.dimension(30 * size, generator.product),
        "orders": generator.fact(240 * size, generator.order),
        "order_items": generator.fact(600 * size, generator.item),
        "order_payments": generator.fact(200 * size, generator.payment),
        "order_reviews": generator.fact(300 * size, generator.review),
        "staged": generator.staged_lines(),
        "wholesale_lines": generator.dimension(40, generator.wholesale_line),
        "wholesale_orders": [
            {"o_orderkey": 1, "o_orderpriority": "high"},
            {"o_orderkey": 2},
        ],
    }


def _geolocation_outlier_rows():
    return [
        {
            "geolocation_zip_code_prefix": zip_prefix,
            "geolocation_lat": latitude,
            "geolocation_lng": longitude,
        }
        for zip_prefix, points in OUTLIER_POINTS.items()
        for latitude, longitude in points
    ]


class _MarketplaceGenerator:
    def __init__(self, seed, size):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        counts = {
            "order": 70,
            "customer": 25,
            "seller": 9,
            "product": 22,
            "review": 160,
        }
        self.counts = {entity: count * size for entity, count in counts.items()}

    def dimension(self, count, row_factory):
        rows = [
            self.with_nulls(row_factory()) | {"line_no": 3 * i + 2**33}
            for i in range(count)
        ]
        return self.random.sample(rows, count)

    def fact(self, count, row_factory):
        rows = []
        for i in range(count):
            batch_index = i % len(ALL_BATCH_IDS)
            arrived_at = datetime(2023, 8, 1) + timedelta(
                days=batch_index, hours=self.pick([0, 1, 1, 23, 49, 900])
            )
            arrived_at += timedelta(microseconds=self.pick([0, 0, 0, 1, 500_001]))
            line_no = i // len(ALL_BATCH_IDS) * 2**28
            metadata = {
                "batch_id": ALL_BATCH_IDS[batch_index],
                "line_no": line_no,
                "arrived_at": arrived_at,
            }
            rows += [self.with_nulls(row_factory()) | metadata] * self.pick(
                [1] * 12 + [2, 3]
            )
        return self.random.sample(rows, len(rows))

    def with_nulls(self, row):
        return {name: self.mostly(value, [None], 0.95) for name, value in row.items()}

    def mostly(self, value, alternatives, probability=0.85):
        return value if self.random.random() < probability else self.pick(alternatives)

    def id(self, entity):
        number = self.mostly(self.random.randrange(self.counts[entity]), [0], 2 / 3)
        key = f"{entity[0]}{number}"
        return self.mostly(key, [key.upper(), f"{key} ", "é", "📦", "￮"], 0.95)

    def amount(self):
        return self.mostly(f"{self.random.randrange(900, 1100) / 100:.2f}", BAD_AMOUNTS)

    def time(self, timestamp):
        return self.mostly(
            timestamp.strftime(self.pick(TIMESTAMP_FORMATS)), BAD_TIMESTAMPS, 0.93
        )

    def moment(self):
        base_date = self.pick(
            [
                datetime(2022, 6, 25),
                datetime(2023, 4, 1),
                datetime(2023, 6, 25),
                datetime(2023, 9, 24),
            ]
        )
        return base_date + timedelta(
            days=self.random.randrange(12), seconds=self.pick([0, 40_000, 86_399])
        )

    def translation(self):
        return {
            "product_category_name": self.pick(CATEGORIES),
            "product_category_name_english": self.pick(["lamps", "mats", None]),
        }

    def point(self):
        index = self.random.randrange(len(ZIPS))
        latitude, longitude = (
            degrees + self.random.random() / 20 for degrees in POINTS[index]
        )
        names = ("zip_code_prefix", "lat", "lng", "city", "state")
        values = (
            ZIPS[index],
            latitude,
            longitude,
            self.pick(CITIES),
            self.pick(STATES),
        )
        return {f"geolocation_{name}": value for name, value in zip(names, values)}

    def address(self, entity):
        values = {
            "id": self.id(entity),
            "zip_code_prefix": self.pick(ZIPS),
            "city": self.pick(CITIES),
            "state": self.pick(STATES),
        }
        return {f"{entity}_{name}": value for name, value in values.items()}

    def product(self):
        return {
            "product_id": self.id("product"),
            "product_category_name": self.pick(CATEGORIES),
            "product_name_lenght": self.random.randrange(60),
            "product_description_lenght": self.random.randrange(900),
        }

    def order(self):
        purchased_at = self.moment()
        hour_offsets = ([0], [0, 1, -1], [30, 1], [-30, 96, 200, 500], [96, 192])
        timestamps = [
            purchased_at + timedelta(hours=self.pick(hours)) for hours in hour_offsets
        ]
        row = {
            "order_id": self.id("order"),
            "customer_id": self.id("customer"),
            "order_status": self.pick(STATUSES),
        }
        row |= {
            name: self.time(timestamp)
            for name, timestamp in zip(ORDER_TIMES, timestamps)
        }
        return row | self.mostly({}, [{"order_delivered_customer_date": None}], 0.8)

    def item(self):
        order_id = self.id("order")
        return {
            "order_id": order_id,
            "order_item_id": self.random.randrange(
                1, self.counts["order"] if order_id == "o0" else 6
            ),
            "product_id": self.id("product"),
            "seller_id": self.id("seller"),
            "price": self.amount(),
            "freight_value": self.amount(),
        }

    def payment(self):
        return {
            "order_id": self.id("order"),
            "payment_sequential": self.pick([1, 1, 2]),
            "payment_type": self.pick(
                ["credit_card", "voucher", "not_defined", " not_defined", "NOT_DEFINED"]
            ),
            "payment_installments": self.mostly(self.pick("123"), BAD_INTEGERS),
            "payment_value": self.mostly(self.amount(), ["10.00"], 0.6),
        }

    def review(self):
        return {
            "review_id": self.id("review"),
            "order_id": self.id("order"),
            "review_score": self.mostly(self.pick("12345"), BAD_INTEGERS),
            "review_comment_title": self.pick(COMMENTS),
            "review_comment_message": self.mostly(
                self.pick(COMMENTS), ["bom " * 5000 + "fim"], 0.9
            ),
            "review_creation_date": self.time(self.moment()),
            "review_answer_timestamp": self.time(self.moment()),
        }

    def wholesale_line(self):
        return {
            "l_orderkey": self.pick([1, 2, 3]),
            "l_linenumber": self.pick([1, 2]),
            "l_suppkey": self.pick([7, 2**40]),
            "l_quantity": self.pick([2.9, -2.9, 3e10, float("nan"), 5.0]),
            "l_returnflag": self.pick([" n ", "N", "r", "\tn", ""]),
        }

    def staged_lines(self):
        files = [[header, *STAGED_LINES, header] for header in STAGED_HEADERS]
        files += [
            [header, *self.random.sample(STAGED_LINES, 2)]
            for header in STAGED_HEADERS * 3
        ]
        files += [
            [STAGED_HEADERS[2]],
            ["ship_by", "2023-02-01", " 2023-02-01T10:00:00Z"],
            ["n", "1", "99999999999"],
        ]
        rows = [
            {"file_id": file_id, "line_no": 5 + 2 * i, "line_text": text}
            for file_id, lines in enumerate(files)
            for i, text in enumerate(lines)
        ]
        return self.random.sample(rows, len(rows))
