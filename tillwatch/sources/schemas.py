"""Schema definitions for all input sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Source:
    """An input table's name and its required columns with their Spark SQL types.

    CSV exports come directly from the shop's source systems, so they may omit the columns in ``optional_in_csv``
    or use the alternative column names in ``csv_aliases``.
    """

    name: str
    columns: Mapping[str, str]
    optional_in_csv: tuple[str, ...] = ()
    csv_aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


INVOICE_LINES = Source(
    "invoice_lines",
    {
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_date": "timestamp_ntz",
        "unit_price": "double",
        "customer_id": "string",
        "country": "string",
        "loaded_at": "timestamp_ntz",
    },
    optional_in_csv=("loaded_at",),
)

PRODUCT_CATALOG = Source(
    "product_catalog",
    {
        "stock_code": "string",
        "description": "string",
        "supplier": "string",
        "cost_price": "double",
        "unit_price_median": "double",
        "lead_time_days": "double",
        "category": "string",
    },
)

RETURN_LINES = Source(
    "return_lines",
    {
        "invoice_no": "string",
        "invoice_date": "timestamp_ntz",
        "stock_code": "string",
        "return_reason": "string",
        "refund_amount": "double",
        "country": "string",
        "loaded_at": "timestamp_ntz",
    },
    optional_in_csv=("invoice_no", "country", "loaded_at"),
)

STOCK_COUNTS = Source(
    "stock_counts",
    {
        "snapshot_date": "date",
        "stock_code": "string",
        "warehouse": "string",
        "on_hand_qty": "string",
        "loaded_at": "timestamp_ntz",
    },
    optional_in_csv=("loaded_at",),
)

WEB_SESSIONS = Source(
    "web_sessions",
    {
        "visit_date": "date",
        "sessions": "string",
        "unique_visitors": "string",
        "channel": "string",
        "device": "string",
    },
    csv_aliases={"Date": "visit_date"},
)

ALERT_REQUESTS = Source(
    "alert_requests",
    {"alert_date": "date", "kpi": "string", "severity": "string"},
    csv_aliases={"Date": "alert_date"},
)

HOLIDAY_CALENDAR = Source(
    "holiday_calendar",
    {"holiday_date": "date", "country": "string", "shop_closed": "boolean"},
)

INVOICE_CSV = Source(
    "invoice_csv", {"record_id": "bigint", "file_name": "string", "raw_line": "string"}
)

SHOP_SOURCES = (
    INVOICE_LINES,
    PRODUCT_CATALOG,
    RETURN_LINES,
    STOCK_COUNTS,
    WEB_SESSIONS,
)
