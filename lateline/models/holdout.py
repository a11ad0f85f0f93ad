"""Date-based train/test split that prevents scored days from leaking into training."""

import warnings
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


class EmptyTrainingSetWarning(UserWarning):
    """A model was not fitted because there are no training rows before the first scored day."""


def is_training_day(first_scored_day: date) -> Column:
    """Return whether a row's `service_date` is before `first_scored_day`."""
    return col("service_date") < lit(first_scored_day.isoformat()).cast("date")


def warn_untrained(first_scored_day: date, fallback: str) -> None:
    """Warn that the training set is empty and describe the fallback used for predictions."""
    message = f"no training rows before {first_scored_day}: {fallback}"
    warnings.warn(message, EmptyTrainingSetWarning, stacklevel=3)
