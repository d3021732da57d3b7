"""Completeness and data quality checks on a site's extract, run before stage 1."""

import logging

from pyspark.sql import DataFrame

from staycast.operators.audits import audit_source_tables, has_zoneless_times
from staycast.sources.schemas import SOURCE_TABLES
from staycast.sources.tables import TableFolder

log = logging.getLogger(__name__)


def validate_tables(folder: TableFolder) -> DataFrame:
    """Return one audit row per source table. Fail on a missing table or column; warn on timezone-naive timestamps."""
    tables = {table: folder.read_as_recorded(table) for table in SOURCE_TABLES}
    for table, df in tables.items():
        if has_zoneless_times(table, df):
            log.warning(
                "%s.%s has no time zone, and is taken as %s",
                table.name,
                table.time_column,
                folder.time_zone,
            )
    return audit_source_tables(tables)
