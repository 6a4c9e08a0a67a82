"""Reusable DataFrame operators: subqueries, global ordering, trees, quality checks."""
