"""Small-cell suppression: statistics based on fewer than ten rows must not be exported from a site."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CELL_SIZE = 10
MASK = f"<{MIN_CELL_SIZE}"
# Placeholder for a count that is either small or hidden to protect a small one (complementary suppression).
WITHHELD = "withheld"


def is_shareable(count_col: str = "n") -> Column:
    """Return whether the count is non-null and meets the minimum cell size."""
    return F.coalesce(F.col(count_col) >= MIN_CELL_SIZE, F.lit(False))


def clamp_count(count_col: Column | str) -> Column:
    """Clamp the count to at least the minimum cell size."""
    return F.greatest(count_col, F.lit(MIN_CELL_SIZE).cast("long"))


def mask_count(count_col: str, as_type: str = "string") -> Column:
    """Mask small or null counts as ``<10``. A ``variant`` serializes to JSON as either a number or the mask string."""
    return F.when(is_shareable(count_col), F.col(count_col).cast(as_type)).otherwise(
        F.lit(MASK).cast(as_type)
    )


def mask_small_cells(
    df: DataFrame, metric_cols: Iterable[str], count_col: str = "n"
) -> DataFrame:
    """Set the count and metric columns to null where the count is below the minimum cell size. No rows are dropped."""
    shareable = is_shareable(count_col)
    return df.withColumns(
        {name: F.when(shareable, F.col(name)) for name in {count_col, *metric_cols}}
    )
