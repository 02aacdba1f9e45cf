"""Normalization of free-text labels, such as home areas and topics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    lit,
    lower,
    nullif,
    transform,
    trim,
)


def clean_label(label: Column | str) -> Column:
    """Trim spaces and lowercase a label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def clean_labels(labels: Column | str) -> Column:
    """Normalize and deduplicate an array of labels, dropping null and empty values."""
    return array_distinct(array_compact(transform(labels, clean_label)))
