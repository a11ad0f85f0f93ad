"""Normalize ids so that realtime feeds can be joined to the timetable."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when

from lateline.functions.columns import ColumnOrName, as_column


def station_id(stop_id: ColumnOrName) -> Column:
    """Extract the station id from a stop id: platform `8501:0:2` gives `8501`. Preserves nulls."""
    return substring_index(stop_id, ":", 1)


def timetable_trip_id(sent_trip_id: ColumnOrName) -> Column:
    """Strip the feed's prefixes from a realtime trip id: `rt:1:T7` gives `T7`. Preserves nulls."""
    return substring_index(sent_trip_id, ":", -1)


def id_or_empty(raw_id: ColumnOrName) -> Column:
    """Replace a missing id with the empty string, which is its protobuf default."""
    return coalesce(raw_id, lit(""))


def sequence_number(stop_sequence: ColumnOrName) -> Column:
    """Parse `stop_sequence` as an integer, returning null unless it is one to nine digits."""
    text = as_column(stop_sequence)
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))
