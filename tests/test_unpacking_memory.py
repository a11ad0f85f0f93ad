"""Extracted records are streamed to disk, so task memory does not grow with archive size."""

from unittest import mock

from pyspark.sql import DataFrameWriter

from lateline.sources.archives import open_archives
from tests.support.builders import (
    make_download,
    make_input_df,
    make_timetable_files,
    make_zip,
)


def test_records_are_written_without_partition_columns(spark):
    body = make_zip(
        make_timetable_files(stops=[{"stop_id": "A", "stop_name": "Alpha"}])
    )
    original_partition_by = DataFrameWriter.partitionBy
    with mock.patch.object(
        DataFrameWriter, "partitionBy", autospec=True
    ) as mock_partition_by:
        mock_partition_by.side_effect = original_partition_by
        _, records = open_archives(
            make_input_df(spark, "feed_archives", [make_download(1, body)])
        )
    assert not any(call.args[1:] for call in mock_partition_by.call_args_list)
    assert [row.stop_name for row in records.stops.collect()] == ["Alpha"]
