"""Text normalization and human-readable row keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

# Row key format, and the optional placeholders for missing values.
KEY_SEPARATOR = "_"
CHANNEL_CODE_LENGTH = 3
UNKNOWN = "UNKNOWN"
MISSING_CHANNEL_CODE = "X"


def normalize_label(text: ColumnOrName) -> Column:
    """Trim spaces and convert to uppercase. Tabs, newlines and non-breaking spaces are preserved."""
    return F.upper(F.trim(text))


def extract_ascii_letters(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and convert to uppercase: ``on-line 2`` becomes ``ONLINE``."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z]+", ""))


def row_key(
    customer_id: ColumnOrName,
    date_text: ColumnOrName,
    channel: ColumnOrName,
    *,
    placeholders: bool = False,
) -> Column:
    """A readable key such as ``17_20260102_ONL``. Different rows can share one.

    Null parts are left out. With ``placeholders`` a missing customer or date makes the whole key
    ``UNKNOWN``, and a null or empty channel is written ``X``.
    """
    customer_part = as_column(customer_id).cast("string")
    date_part = F.replace(date_text, F.lit("-"))
    channel_code = F.upper(F.substring(channel, 1, CHANNEL_CODE_LENGTH))
    if not placeholders:
        return F.concat_ws(KEY_SEPARATOR, customer_part, date_part, channel_code)
    channel_code = F.when(as_column(channel) != "", channel_code).otherwise(
        MISSING_CHANNEL_CODE
    )
    separator = F.lit(KEY_SEPARATOR)
    return F.coalesce(
        F.concat(customer_part, separator, date_part, separator, channel_code),
        F.lit(UNKNOWN),
    )
