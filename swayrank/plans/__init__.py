"""Execution strategies for large, skewed data: joins, ordering, iteration and checkpointing."""
