"""Relational building blocks beyond single Spark calls: rule conditions,
fused aggregate gates, latest-version selection, h-index, blocked substring
join, BM25 ranking and HTML extraction."""
