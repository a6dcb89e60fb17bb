"""Structured Streaming jobs that update stored tables as files arrive.

Records can arrive weeks late and must still be included, so no job sets a watermark. The state store holds only
one row per day and country, warehouse or KPI; data that grows with sales volume is persisted in tables. Batch
writes are idempotent, so a restart neither loses nor duplicates rows.
"""
