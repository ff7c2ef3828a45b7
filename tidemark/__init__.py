"""tidemark: business and operational reporting on Spark DataFrames.

Calendars and time intelligence, ABC segmentation and statistics,
dependency graphs over database catalogs, catalog reports and SQL-Agent
style job-run analytics, each written as plain functions over DataFrames
so that Catalyst plans and scales them.
"""

__version__ = "0.1.0"
