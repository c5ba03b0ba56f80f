"""Transaction record columns and the base tier and risk scoring rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.bands import Bands

# Columns of a transaction record, excluding the ingestion timestamp.
RECORD_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount",
    "status",
    "transaction_date",
    "channel",
)

# Business constants: statuses, amount tiers, risk scores and the high-risk channel.
COMPLETED = "completed"
PENDING = "pending"
FAILED = "failed"
STATUSES = (COMPLETED, PENDING, FAILED)
TIERS = Bands(labels=("basic", "standard", "premium"), bounds=(1000, 3000))
LOW_RISK, MEDIUM_RISK, HIGH_RISK = 0.1, 0.5, 0.9
RISKY_CHANNEL = "online"


@dataclass(frozen=True)
class Scoring:
    """Rules for deriving a tier and a risk score from ``amount`` and ``channel``.

    NaN amounts fall in the top tier. With ``nan_as_null``, they fall in the lowest, as nulls do.
    """

    tiers: Bands = TIERS
    risky_channel: str = RISKY_CHANNEL
    nan_as_null: bool = False

    def tier(self) -> Column:
        """Bucket ``amount`` into a tier."""
        return self.tiers.grade("amount", nan_as_null=self.nan_as_null)

    def risk_score(self) -> Column:
        """Score the lowest tier low, the top tier on the risky channel high, and others medium."""
        tier, labels = self.tier(), self.tiers.labels
        is_high_risk = (tier == labels[-1]) & (F.col("channel") == self.risky_channel)
        return (
            F.when(tier == labels[0], LOW_RISK)
            .when(is_high_risk, HIGH_RISK)
            .otherwise(MEDIUM_RISK)
        )

    def apply(self, transactions: DataFrame) -> DataFrame:
        """Add ``tier`` and ``risk_score``."""
        return transactions.withColumns(
            {"tier": self.tier(), "risk_score": self.risk_score()}
        )


BASE_SCORING = Scoring()


def completed(transactions: DataFrame) -> DataFrame:
    """Filter to completed transactions. The status must match exactly."""
    return transactions.filter(F.col("status") == COMPLETED)
