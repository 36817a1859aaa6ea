"""vendalake: a Spark-native retail lakehouse.

Loads relational extracts and mobile-app events from a raw landing zone into
processed tables, keeps those tables current by merging change-data-capture
(CDC) logs, checks keys, types and references, and reports sales by customer
and product category. Every job is a Spark DataFrame plan; see README.md.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
