"""souk: a Spark-native batch warehouse for an online marketplace.

The package extracts shop tables (full or incremental), validates them with
ordered declarative rules, lands them in append-only or replaceable landing
tables, builds staging views, a star schema and three reports, and guards the
result with data tests and health checks. Every step is a function of Spark
DataFrames, so Catalyst plans and runs the work on any cluster size.
"""

__version__ = "0.1.0"
