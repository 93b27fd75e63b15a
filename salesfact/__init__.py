"""Sales and income-statement analytics on Spark.

The package turns raw ERP tables (invoice headers and lines, customers,
products, sales reps) into a line-level sales fact, keeps a deduplicated
sales history up to date in batch or with Structured Streaming, and rolls
sales, costs, expenses and commissions up into monthly reports and income
statements.  Everything is expressed with DataFrame operations so that
Catalyst plans the joins, aggregations and shuffles.
"""

__all__ = ["schemas", "session"]
