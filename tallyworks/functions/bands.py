"""Bucket numeric values into labeled bands."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Band labels from lowest to highest, separated by strictly increasing bounds.

    A value equal to a bound falls in the higher band if ``inclusive``, otherwise in the lower.
    """

    labels: tuple[str, ...]
    bounds: tuple[float, ...]
    inclusive: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("bands need exactly one label more than bounds")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("band bounds must rise strictly")

    def grade(self, value: ColumnOrName, *, nan_as_null: bool = False) -> Column:
        """Return the label of the band containing ``value``.

        Null gets the lowest label. NaN gets the highest, as Spark orders it above every number,
        unless ``nan_as_null`` is set.
        """
        value_col = F.nanvl(value, F.lit(None)) if nan_as_null else as_column(value)
        band_label = F.lit(self.labels[0])
        for bound, label in zip(self.bounds, self.labels[1:], strict=True):
            meets_threshold = (
                value_col >= bound if self.inclusive else value_col > bound
            )
            band_label = F.when(meets_threshold, label).otherwise(band_label)
        return band_label
