"""Campaign-finance analytics on Spark.

Bulk filings of a federal campaign-finance regulator arrive as pipe-delimited
archive lines. This package turns them into typed raw tables partitioned by
election cycle, decodes them into staging models, rebuilds the marts that the
dashboards read, answers the dashboard questions and reports on data quality.

Every step is a plain function from DataFrames to DataFrames, so a pipeline is a
single Catalyst plan until a sink writes it.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
