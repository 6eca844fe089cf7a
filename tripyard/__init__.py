"""tripyard: trip analytics on Spark.

Loads landed taxi-trip pages incrementally, types and upserts them into a staging
table, derives the fact table and the KPI tables, and computes the dashboard
reports, all as DataFrame and Structured Streaming jobs.
"""

__all__ = ["schemas"]
