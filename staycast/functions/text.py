"""Normalization of manually entered categories and units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing code level.
UNKNOWN = "UNK"


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase the text."""
    return F.lower(F.trim(text))


def to_token(text: Column | str) -> Column:
    """Normalize the text and replace each run of spaces or hyphens with a single underscore."""
    normalized = normalize_text(text)
    has_separator = normalized.contains(" ") | normalized.contains("-")
    return F.when(has_separator, F.regexp_replace(normalized, "[ -]+", "_")).otherwise(
        normalized
    )


def has_text(text: Column | str) -> Column:
    """Return whether the text has a non-space character, or null if null. Much cheaper than checking its token."""
    return F.trim(text) != ""


def to_token_or_unknown(text: Column | str) -> Column:
    """Convert the text to a token, or ``UNK`` if it is null or blank."""
    return F.when(has_text(text), to_token(text)).otherwise(UNKNOWN)
