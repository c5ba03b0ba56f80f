"""Python UDF implementations of the enrichment: the default row-level and vectorized batch rules.

They match the base rules for finite amounts and ASCII channels, but differ on these edge cases:

==================  ==============  ===========  ===========
value               base rules      row rules    batch rules
==================  ==============  ===========  ===========
null or -inf        basic           basic        null
NaN amount          premium         basic        null
null channel        null            UNKNOWN      null
channel ``straße``  STRAE           STRASSE      STRASSE
missing key part    omitted         placeholder  no key
==================  ==============  ===========  ===========
"""

import re
import sys
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from tallyworks.functions.text import (
    CHANNEL_CODE_LENGTH,
    KEY_SEPARATOR,
    MISSING_CHANNEL_CODE,
    UNKNOWN,
)
from tallyworks.operators.python_rules import BatchRule, RowRule
from tallyworks.plans.transactions.scoring import (
    HIGH_RISK,
    LOW_RISK,
    MEDIUM_RISK,
    RISKY_CHANNEL,
    TIERS,
)

# These functions are pickled by value and reference only plain values, so this package does not
# need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_LABELS, _BOUNDS = TIERS.labels, TIERS.bounds
_UPPERCASE_PATTERN = re.compile("[A-Z]+")


def _tier_index(amount: float | None) -> int:
    """Return the number of tier bounds below the amount, or 0 for null and NaN."""
    return 0 if amount is None else bisect_left(_BOUNDS, amount)


def tier_of(amount: float | None) -> str:
    """Return the tier label for an amount."""
    return _LABELS[_tier_index(amount)]


def risk_of(amount: float | None, channel: str | None) -> float:
    """Return the risk score for a transaction."""
    top_tier_risk = HIGH_RISK if channel == RISKY_CHANNEL else MEDIUM_RISK
    return (LOW_RISK, MEDIUM_RISK, top_tier_risk)[_tier_index(amount)]


def capitals_of(channel: str | None) -> str:
    """Normalize a channel by uppercasing it and keeping only the letters A-Z."""
    return (
        UNKNOWN
        if channel is None
        else "".join(_UPPERCASE_PATTERN.findall(channel.upper()))
    )


def key_of(customer_id: int | None, date_text: str | None, channel: str | None) -> str:
    """Build the row key, using placeholders for missing values."""
    if None in (customer_id, date_text):
        return UNKNOWN
    code = channel[:CHANNEL_CODE_LENGTH].upper() if channel else MISSING_CHANNEL_CODE
    return KEY_SEPARATOR.join((str(customer_id), date_text.replace("-", ""), code))


def tiers_of(amounts: pd.Series) -> pd.Series:
    """Return the tier label for each amount. Null, NaN and negative infinity map to null."""
    tier_indices = np.searchsorted(_BOUNDS, amounts.to_numpy())
    tiers = pd.Series(
        np.array(_LABELS, dtype=object)[tier_indices], index=amounts.index
    )
    return tiers.where(amounts > -np.inf, None)


def risks_of(amounts: pd.Series, channels: pd.Series) -> np.ndarray:
    """Vectorized version of :func:`risk_of`."""
    is_high_risk = (amounts > _BOUNDS[-1]) & (channels == RISKY_CHANNEL)
    return np.select(
        [is_high_risk, amounts > _BOUNDS[0]], [HIGH_RISK, MEDIUM_RISK], LOW_RISK
    )


def all_capitals_of(channels: pd.Series) -> pd.Series:
    """Normalize channels, calling :func:`capitals_of` once per distinct value. Preserves nulls."""
    codes, unique_channels = pd.factorize(channels)
    # factorize encodes nulls as -1, which indexes the trailing None.
    normalized = np.array([*map(capitals_of, unique_channels), None], dtype=object)
    return pd.Series(normalized[codes], index=channels.index)


ROW_RULES = (
    RowRule("tier", tier_of, ("amount",)),
    RowRule("risk_score", risk_of, ("amount", "channel"), "double"),
    RowRule("channel_norm", capitals_of, ("channel",)),
    RowRule("row_key", key_of, ("customer_id", "transaction_date", "channel")),
)
BATCH_RULES = (
    BatchRule("tier", tiers_of, ("amount",)),
    BatchRule("channel_norm", all_capitals_of, ("channel",)),
)
BATCH_RISK = BatchRule("risk_score", risks_of, ("amount", "channel"), "double")
