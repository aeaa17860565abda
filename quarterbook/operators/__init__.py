"""Reusable relational steps: projections, joins, aggregations, top-k, unions."""
