"""Retail KPI monitoring on Spark: clean the sources, build KPIs, flag drift and rank its likely causes."""

__version__ = "0.1.0"
