"""Pipeline settings that can be configured without code changes."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace

from pyspark.sql import SparkSession

from tillwatch.operators import drift, labels
from tillwatch.operators.cleaning import COST_RATIO
from tillwatch.operators.drift import DriftRule
from tillwatch.operators.forest import ForestSettings
from tillwatch.operators.kpis import SESSIONS_PER_ORDER
from tillwatch.operators.labels import LabelMap
from tillwatch.operators.seasonality import ForecastSettings
from tillwatch.operators.segment_search import SearchSettings
from tillwatch.sources import files, schemas

SETTINGS_FILE_CONF_KEY = "spark.tillwatch.settings"


@dataclass(frozen=True)
class Settings:
    """Label mappings, assumptions for estimated values, and detector thresholds.

    ``csv_line_breaks`` lists the sources whose CSV files may have line breaks within quoted fields.
    """

    suppliers: LabelMap = labels.SUPPLIERS
    categories: LabelMap = labels.CATEGORIES
    warehouses: LabelMap = labels.WAREHOUSES
    channels: LabelMap = labels.CHANNELS
    return_reasons: LabelMap = labels.RETURN_REASONS
    csv_line_breaks: tuple[str, ...] = (schemas.RETURN_LINES.name,)
    cost_ratio: float = COST_RATIO
    sessions_per_order: float = SESSIONS_PER_ORDER
    profit: DriftRule = drift.PROFIT_RULE
    conversion: DriftRule = drift.CONVERSION_RULE
    refunds: DriftRule = drift.REFUND_RULE
    inventory: DriftRule = drift.INVENTORY_RULE
    forest: ForestSettings = ForestSettings()
    forecast: ForecastSettings = ForecastSettings()
    search: SearchSettings = SearchSettings()

    @property
    def daily_rules(self) -> tuple[DriftRule, ...]:
        """The drift rules that run on the daily KPI table."""
        return (self.profit, self.conversion, self.refunds)

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """Load settings from the TOML file set in ``spark.tillwatch.settings``, or use the defaults if it is unset."""
        path = spark.conf.get(SETTINGS_FILE_CONF_KEY, None)
        return cls.from_toml(files.read_text(spark, path)) if path else cls()

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Return the default settings with the overrides from a TOML document applied.

        A table named after a label mapping extends that mapping; any other table overrides the fields that it
        lists. Unknown keys are rejected, so that a misspelt setting is not silently ignored.
        """
        defaults, overrides = cls(), tomllib.loads(text)
        _reject_unknown_settings(overrides, defaults)
        for name, value in overrides.items():
            default = getattr(defaults, name)
            if isinstance(default, LabelMap):
                overrides[name] = default.extended(value)
            elif is_dataclass(default):
                _reject_unknown_settings(value, default)
                overrides[name] = replace(default, **value)
        return replace(defaults, **overrides)


def _reject_unknown_settings(overrides: dict, target: object) -> None:
    unknown_keys = overrides.keys() - {field.name for field in fields(target)}
    if unknown_keys:
        raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}.")
