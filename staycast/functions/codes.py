"""Event codes: ``//``-delimited levels, such as ``LAB//serum_lactate//mmol/l//bedside``. A single ``/`` is literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "//"

# Levels in a feature code: domain and concept for measurements, plus the value for categorical events.
MEASUREMENT_DEPTH = 2
CATEGORY_DEPTH = 3

# Diagnoses are coded after discharge, so using them as features causes target leakage.
DIAGNOSIS_DOMAIN = "HOSP_DX"


def make_code(domain: str | Column, *sublevels: Column) -> Column:
    """Build a code from a domain and its sublevels, all of which must be non-null."""
    return F.concat_ws(SEPARATOR, F.lit(domain), *sublevels)


def levels(code: Column | str) -> Column:
    """Split a code into levels from left to right, preserving empty levels."""
    return F.split(code, SEPARATOR)


def get_code_domain(code: Column | str) -> Column:
    """Return the first level of a code."""
    return F.substring_index(code, SEPARATOR, 1)


def is_in_domain(code: Column | str, domain: str) -> Column:
    """Return whether the code is in ``domain`` and has at least one sublevel. Returns null for null input."""
    return F.startswith(code, F.lit(domain + SEPARATOR))


def get_feature_code(code: Column | str, is_numeric: Column) -> Column:
    """Strip units, order types and actions from a code so that its variants map to the same feature."""
    depth = F.when(is_numeric, MEASUREMENT_DEPTH).otherwise(CATEGORY_DEPTH)
    return F.array_join(F.slice(levels(code), 1, depth), SEPARATOR)


def get_parent_code(code: Column | str) -> Column:
    """Return the code without its last level, or null for a single-level code."""
    parts = levels(code)
    return F.when(
        F.size(parts) > 1, F.array_join(F.slice(parts, 1, F.size(parts) - 1), SEPARATOR)
    )
