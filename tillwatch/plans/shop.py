"""Lazily evaluated DataFrame definitions for the shop's tables, built from the raw sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cleaning, drift, kpis
from tillwatch.operators.costing import CostedSales
from tillwatch.plans.settings import Settings
from tillwatch.session import run_concurrently
from tillwatch.sources import schemas
from tillwatch.sources.raw import (
    SourceError,
    is_csv,
    resolve_source_path,
    scan_csv,
    scan_parquet,
)
from tillwatch.sources.schemas import Source

COUNTRY_KEYS = ("country",)


class Shop:
    """The raw sources in ``data_dir`` and the tables derived from them. Sources are loaded on first access.

    ``locations`` maps source names to paths that override the default directory or file name.
    ``broken_lines`` holds the malformed lines of each CSV source loaded so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings or Settings.of(spark)
        self._locations = dict(locations or {})
        self._opened: dict[str, DataFrame] = {}
        self.broken_lines: dict[str, DataFrame] = {}

    def path(self, source: Source) -> str:
        """Resolve the source's path, preferring an override in ``locations``."""
        return self._locations.get(source.name) or resolve_source_path(
            self.spark, self.data_dir, source
        )

    def raw(self, source: Source) -> DataFrame:
        """Return the raw source with its declared schema applied."""
        if source.name not in self._opened:
            path = self.path(source)
            if is_csv(path):
                scan_result = scan_csv(
                    self.spark,
                    path,
                    source,
                    source.name in self.settings.csv_line_breaks,
                )
                self._opened[source.name], self.broken_lines[source.name] = scan_result
            else:
                self._opened[source.name] = scan_parquet(self.spark, path, source)
        return self._opened[source.name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, resolving them concurrently to overlap file listing and footer reads."""
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in names]
        )

    @cached_property
    def alert_requests(self) -> DataFrame:
        """Alerts submitted by staff for root cause analysis."""
        return self.raw(schemas.ALERT_REQUESTS)

    @cached_property
    def holidays(self) -> DataFrame:
        """Scheduled holidays and closures, or an empty DataFrame if there is no calendar source."""
        source = schemas.HOLIDAY_CALENDAR
        try:
            self.path(source)
        except SourceError:
            return self.spark.createDataFrame([], source.schema).limit(0)
        return self.raw(source)

    @cached_property
    def sales_clean(self) -> DataFrame:
        """Cleaned invoice lines."""
        return cleaning.clean_sales(self.raw(schemas.INVOICE_LINES))

    @cached_property
    def catalog(self) -> DataFrame:
        """Standardised products without lead time imputation, which requires an extra pass."""
        settings = self.settings
        raw = self.raw(schemas.PRODUCT_CATALOG)
        return cleaning.standardise_products(
            raw, settings.suppliers, settings.categories, settings.cost_ratio
        )

    @cached_property
    def products_clean(self) -> DataFrame:
        """Cleaned products."""
        settings = self.settings
        raw = self.raw(schemas.PRODUCT_CATALOG)
        return cleaning.clean_products(
            raw, settings.suppliers, settings.categories, settings.cost_ratio
        )

    @cached_property
    def inventory_clean(self) -> DataFrame:
        """Cleaned stock counts."""
        return cleaning.clean_inventory(
            self.raw(schemas.STOCK_COUNTS), self.settings.warehouses
        )

    @cached_property
    def sessions_clean(self) -> DataFrame:
        """Cleaned daily web traffic."""
        return cleaning.clean_sessions(
            self.raw(schemas.WEB_SESSIONS), self.settings.channels
        )

    @cached_property
    def returns_clean(self) -> DataFrame:
        """Cleaned refund records."""
        return cleaning.clean_returns(
            self.raw(schemas.RETURN_LINES), self.settings.return_reasons
        )

    @cached_property
    def enriched(self) -> DataFrame:
        """Cleaned invoice lines enriched with supplier, category, cost and profit."""
        return kpis.enrich_sales(
            *self.tables("sales_clean", "catalog"), self.settings.cost_ratio
        )

    @cached_property
    def costed(self) -> CostedSales:
        """Cleaned invoice lines paired with the catalog for aggregation."""
        return CostedSales(
            *self.tables("sales_clean", "catalog"), self.settings.cost_ratio
        )

    @cached_property
    def daily_kpis(self) -> DataFrame:
        """The daily KPI table."""
        returns, sessions, *_ = self.tables(
            "returns_clean", "sessions_clean", "sales_clean", "catalog"
        )
        return kpis.daily_kpis(
            self.costed, returns, sessions, self.settings.sessions_per_order
        )

    @cached_property
    def daily_conversion(self) -> DataFrame:
        """The conversion columns of the daily KPI table, which do not depend on the catalog or refunds."""
        return kpis.daily_conversion(
            *self.tables("sales_clean", "sessions_clean"),
            self.settings.sessions_per_order,
        )

    @cached_property
    def supplier_weekly_kpis(self) -> DataFrame:
        """The weekly supplier KPI table."""
        return kpis.supplier_weekly_kpis(self.costed)

    @cached_property
    def inventory_daily_kpis(self) -> DataFrame:
        """The inventory KPI table."""
        return kpis.inventory_daily_kpis(self.inventory_clean)

    @cached_property
    def country_profit(self) -> DataFrame:
        """Daily profit by country."""
        return kpis.daily_profit(
            self.costed.transform(cleaning.with_country), COUNTRY_KEYS
        )

    @cached_property
    def country_daily_kpis(self) -> DataFrame:
        """Daily profit and refund KPIs by country."""
        returns, *_ = self.tables("returns_clean", "sales_clean", "catalog")
        return country_daily_kpis(self.costed, returns)

    @cached_property
    def country_alerts(self) -> DataFrame:
        """Profit and refund alerts by country."""
        return country_alerts(self.country_daily_kpis, self.settings)


def country_daily_kpis(costed_sales: CostedSales, returns: DataFrame) -> DataFrame:
    """Aggregate sales and refunds into daily profit and refund KPIs by country."""
    return kpis.daily_trade_kpis(
        costed_sales.transform(cleaning.with_country),
        cleaning.with_country(returns),
        COUNTRY_KEYS,
    )


def country_alerts(
    country_kpis: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Apply the profit and refund rules per country to detect drift masked by shop-wide totals."""
    return drift.zscore_alerts(
        country_kpis, [settings.profit, settings.refunds], COUNTRY_KEYS
    )
