"""Column expressions for delays, which are represented as signed seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit

from lateline.functions.columns import ColumnOrName, as_column

# An arrival is late if it is delayed by at least two minutes.
LATE_THRESHOLD_S = 120
# The regression models are defined on typical delays of up to an hour.
MAX_PLAUSIBLE_DELAY_S = 3600
# A delay of half a day or more indicates a date error in the feed.
WRONG_DAY_THRESHOLD_S = 12 * 3600


def is_late(delay_s: ColumnOrName, threshold_s: int = LATE_THRESHOLD_S) -> Column:
    """Return whether the delay is at least `threshold_s`, or null if the delay is null."""
    return as_column(delay_s) >= threshold_s


def is_plausible(delay_s: ColumnOrName) -> Column:
    """Return whether the absolute delay is at most one hour."""
    return as_column(delay_s).between(-MAX_PLAUSIBLE_DELAY_S, MAX_PLAUSIBLE_DELAY_S)


def is_wrong_day(
    delay_s: ColumnOrName, wrong_day_s: int = WRONG_DAY_THRESHOLD_S
) -> Column:
    """Return whether the absolute delay is at least `wrong_day_s`, or null if the delay is null."""
    return F.abs(as_column(delay_s).cast("bigint")) >= wrong_day_s


def delay_or_zero(delay_s: ColumnOrName) -> Column:
    """Replace a null delay with zero, so a stop with no reported delay counts as on time."""
    return coalesce(delay_s, lit(0))


def delay_minutes(delay_s: ColumnOrName) -> Column:
    """Convert a delay to minutes, rounding down so that 30 seconds early is -1."""
    return floor(as_column(delay_s) / 60)
