"""Column expressions for date parsing, date formatting and ingestion time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

# Spark's cast also accepts partial dates and trailing text, so validate the format first.
_STRICT_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_LENIENT_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} *\z"


def parse_date_strict(text: ColumnOrName) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; return null for anything else."""
    return _parse_date_if_matches(as_column(text), _STRICT_DATE_PATTERN)


def parse_date_lenient(text: ColumnOrName) -> Column:
    """Like :func:`parse_date_strict`, but allow surrounding spaces and one-digit months and days."""
    return _parse_date_if_matches(as_column(text), _LENIENT_DATE_PATTERN)


def format_year_month(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring_index(as_column(date_col).cast("date").cast("string"), "-", 2)


def ingestion_date() -> Column:
    """Return the date on which a row was ingested."""
    return F.col("ingested_at").cast("date")


def ingested_before(cutoff_date: str) -> Column:
    """Return whether a row was ingested before the start of ``cutoff_date``."""
    return F.col("ingested_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def format_date_parts(
    year: ColumnOrName, month: ColumnOrName, day: ColumnOrName
) -> Column:
    """Format integer year, month and day columns as ``yyyy-MM-dd``."""
    return F.format_string("%04d-%02d-%02d", year, month, day)


def _parse_date_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text).try_cast("date")
