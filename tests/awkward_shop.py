"""A small retail dataset with every kind of data quality issue, at far higher rates than real data.

All rows are synthetic test data, including the deliberately corrupted text.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import inf, nan
from random import Random

from tests.helpers import day, noon_on_day
from tillwatch.sources.csv_text import SALES_HEADER

NO_BREAK, WIDE_SPACE = chr(0xA0), chr(0x3000)

# Three sales periods, around the delivery dates and New Year, separated by long gaps.
SALES_DAY_OFFSETS = [
    offset
    for offset in (*range(165, 200), *range(345, 375), *range(388, 410))
    if offset % 7 != 6
]

STOCK_CODES = ["HOT"] * 6 + [
    "a1",
    " A1\t",
    "twice",
    f"{WIDE_SPACE}straße",
    "UNLISTED",
    "nan",
    "",
    "😀",
    "ｚ",
    None,
]
COUNTRIES = (
    ["Vestria"] * 5
    + ["São Brevo"] * 3
    + [f"Vestria{NO_BREAK}", "vestria", " ", "Quorrin, Rep.", None]
)
PRICES = [
    2.5,
    2.5,
    9.99,
    9.99,
    14.0,
    14.0,
    120.05,
    0.004,
    0.0,
    -0.0,
    -3.0,
    None,
    nan,
    inf,
]
QUANTITIES = [1, 1, 2, 3, 6, 12, 12, 48, -1, -5, 0, None]
CUSTOMER_IDS = [
    "17",
    " 17.0 ",
    "1.7e1",
    "+18",
    "5000000019",
    "9007199254740993",
    "9007199254740992.0",
]
CUSTOMER_IDS += ["17.5", "1e30", "1d", "guest", "", "NaN", None]
RAW_COUNTS = [
    "4",
    "12.0",
    " 7 ",
    "0",
    "2.5",
    "1e2",
    "-1",
    "-3.0",
    "-2",
    "1,200",
    "12 pcs",
    "Infinity",
    "1e999",
    "",
    None,
]
RETURN_REASONS = [
    "damaged",
    "Damaged",
    "DAMAGED",
    "damaged ",
    "WRONG ITEM",
    'too "big",\r\nsent back\\',
    "",
    None,
]
WAREHOUSES = [
    "WH-London",
    "WH-London ",
    "Main",
    "Warehouse North",
    " WH-North",
    "Dépôt Sud",
    None,
]
KPIS = [
    "Profit",
    "Profit",
    "RefundRate",
    "RefundRate",
    "ConversionRate",
    "InventoryInconsistency",
]
KPIS += ["MultiKPI_Anomaly", "profit", "RefundRate ", ""]

CSV_LINES = [
    SALES_HEADER,
    "",
    " ",
    '1,A,"Lamp, 12"" tall",3.0,2024-02-29 10:15:00, 2.50 ,17.0,Vestria',
    '1,A,"Lamp, 12"" tall",3.0,2024-02-29 10:15:00, 2.50 ,17.0,Vestria',
    '"NA",n/a,"",two,2024-02-30 10:15:00,free,17.5, None',
    "#2, b ,Mug,1e2,2024-3-1 10:15:00,1e999,-4,",
    ",,,,,,,",
    '3,A,"never closed,1,2024-03-01 10:15:00,1,1,Vestria',
    '3,A,stray"quote,1,2024-03-01 10:15:00,1,1,Vestria',
    '3,A,"closed"early,1,2024-03-01 10:15:00,1,1,Vestria',
    "4,A,Too few,1",
    "5,A,Too many,1,2024-03-01 10:15:00,1,1,Vestria,extra",
    '6,A,"' + 'long ""text"", ' * 3000 + '",1,2024-09-29 02:30:00,1,1,Vestria',
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all seven source tables."""
    rng = Random(7)
    choice = rng.choice

    def make_timestamps(offset: int) -> dict:
        invoiced_at = noon_on_day(offset) + timedelta(minutes=rng.randrange(-720, 720))
        loaded_at = invoiced_at + timedelta(days=choice([0] * 8 + [1, 2, 40]))
        return {
            "invoice_date": None if rng.random() < 0.02 else invoiced_at,
            "loaded_at": loaded_at,
        }

    def make_invoice_no(offset: int) -> str | None:
        base = f"{offset - choice([0, 0, 0, 0, 1, 9, 20])}{rng.randrange(6)}"
        return choice(
            [base] * 8
            + [f" {base}", f"C{base}", f"{NO_BREAK}C{base}", f"c{base}", "", None]
        )

    def make_sale(offset: int) -> dict:
        quantity = choice(QUANTITIES)
        return {
            "invoice_no": make_invoice_no(offset),
            "stock_code": choice(STOCK_CODES),
            "description": choice(["Crème pot", " unknown", "  ", None]),
            "quantity": quantity and quantity * (8 if offset > 380 else 1),
            "unit_price": choice(PRICES),
            "customer_id": choice(CUSTOMER_IDS),
            "country": choice(COUNTRIES),
            **make_timestamps(offset),
        }

    def make_refund(offset: int) -> dict:
        return {
            "invoice_no": make_invoice_no(offset),
            "stock_code": choice(STOCK_CODES),
            "return_reason": choice(RETURN_REASONS),
            "refund_amount": choice(
                [2.5, 2.5, 9.99, 14.0, 14.0, 600.25, 0.0, -2.5, None, nan, -inf]
            ),
            "country": choice(COUNTRIES),
            **make_timestamps(offset),
        }

    def make_stock_count(offset: int) -> dict:
        return {
            "snapshot_date": None if rng.random() < 0.02 else day(offset),
            "stock_code": choice(STOCK_CODES),
            "warehouse": choice(WAREHOUSES),
            "on_hand_qty": choice(RAW_COUNTS),
            "loaded_at": noon_on_day(offset + choice([0, 0, 1])),
        }

    def make_web_traffic(offset: int) -> dict:
        return {
            "visit_date": day(offset),
            "sessions": choice(
                ["300", " 410 ", "520.0", "350", "380", "90", "0", "n/a", None]
            ),
            "unique_visitors": choice(["200", "2.5e2", "", None]),
            "channel": choice(["organic", " Organic", "PAID", "paid", "", None]),
            "device": choice(
                ["smart-tv", "2in1", "MOBILE", "mobile ", "téléphone", "", None]
            ),
        }

    def make_product(code: str) -> dict:
        return {
            "stock_code": code,
            "description": choice(["Maße", None]),
            "supplier": choice(
                [
                    "ACME SUPPLIES",
                    "acme-supplies",
                    " Euro Parts ",
                    "Euro Parts",
                    "euro parts",
                    None,
                ]
            ),
            "cost_price": choice([1.1, -1.9, 0.0, None, nan]),
            "unit_price_median": choice([3.0, None, inf]),
            "lead_time_days": choice([2.0, 5.0, 8.0, 999.0, None, nan]),
            "category": choice(
                ["home decor", "LIGHTING", "lighting", "Unknown", "Fête ", None]
            ),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        duplicates = rng.sample(rows, len(rows) // 10)
        return (
            rows
            + duplicates
            + [{**row, "loaded_at": noon_on_day(420)} for row in duplicates[::2]]
        )

    constant_sales = [
        {"country": "Flatland", "invoice_date": noon_on_day(offset), "unit_price": 0.1}
        for offset in SALES_DAY_OFFSETS
    ]
    zero_price_sales = [
        {
            "invoice_date": noon_on_day(411),
            "loaded_at": noon_on_day(411),
            "unit_price": 0.0,
        }
    ]
    outlier_refund = {
        "invoice_no": "C9",
        "invoice_date": noon_on_day(368),
        "quantity": -900,
        "refund_amount": 90_000.0,
    }
    null_stock_counts = [
        {"snapshot_date": day(SALES_DAY_OFFSETS[40]), "on_hand_qty": None}
    ] * 600
    nearby_offsets = [
        offset + shift for offset in SALES_DAY_OFFSETS for shift in (0, 1)
    ]
    alert_dates = [day(choice(nearby_offsets)) for _ in range(90)] + [
        date(1999, 1, 1),
        day(260),
        day(900),
    ] * 6
    return {
        "invoice_lines": add_duplicates(
            [
                make_sale(offset)
                for offset in SALES_DAY_OFFSETS
                for _ in range(choice([6, 30, 30]))
            ]
        )
        + constant_sales * 3
        + zero_price_sales
        + [outlier_refund],
        "product_catalog": [
            make_product(code)
            for code in ("hot", "A1", "TWICE", " twice", "STRASSE", "NAN", "😀", "X")
        ],
        "return_lines": add_duplicates(
            [make_refund(choice(nearby_offsets)) for _ in range(400)]
            + [make_refund(411), outlier_refund]
        ),
        "stock_counts": add_duplicates(
            [
                make_stock_count(offset)
                for offset in SALES_DAY_OFFSETS[::2]
                for _ in range(30)
            ]
        )
        + null_stock_counts,
        "web_sessions": [
            make_web_traffic(offset)
            for offset in sorted(set(nearby_offsets))[3:]
            if offset % 11
        ],
        "alert_requests": add_duplicates(
            [
                {
                    "alert_date": alert_date,
                    "kpi": choice(KPIS),
                    "severity": choice(["High", "Medium"]),
                }
                for alert_date in alert_dates
            ]
        ),
        "invoice_csv": [
            {"record_id": record_id, "raw_line": line}
            for record_id, line in enumerate(CSV_LINES)
        ],
    }
