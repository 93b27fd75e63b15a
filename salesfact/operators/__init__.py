"""DataFrame operators: filters, joins, line collapsing and set operations."""
