"""Log a summary of a job's input before it runs."""

import logging
import sys

from pyspark.sql import DataFrame

PREVIEW_ROWS = 5

logger = logging.getLogger("tallyworks")


def log_input(name: str, df: DataFrame) -> None:
    """Log a table's row count, read from Parquet footers, and a preview of its first rows.

    If logging is configured, the report is logged at INFO and is not computed when that level is
    disabled. Otherwise it is printed to stderr.
    """
    if logger.hasHandlers() and not logger.isEnabledFor(logging.INFO):
        return
    preview = "\n".join(f"  {row.asDict()}" for row in df.take(PREVIEW_ROWS))
    report = f"{name} holds {df.count()} rows, beginning with:\n{preview}"
    if logger.hasHandlers():
        logger.info(report)
    else:
        print(report, file=sys.stderr)
