"""Helpers for inspecting Spark physical plans as text."""

import contextlib
import io
import re
from collections.abc import Callable, Iterator
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.settings import changed_settings

_UNSCALABLE_NODE_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroups"
)


def get_plan(rows: DataFrame) -> str:
    """Return the current physical plan, with details for every node."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def get_final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    rows.toArrow()
    return get_plan(rows)


def get_shuffled_columns(job: Callable[[], DataFrame]) -> list[set[str]]:
    """Return the columns of each shuffle in the job's result plan, with auto-broadcast disabled."""
    with changed_settings(
        SparkSession.active(), {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_plan(job()))
    return [set(re.findall(r"(\w+)#", column_list)) for column_list in inputs]


def assert_scalable(rows: DataFrame) -> None:
    """Assert the plan has no cross or nested loop join, row-wise Python UDF or grouped map UDF."""
    assert not _UNSCALABLE_NODE_PATTERN.search(
        rows._jdf.queryExecution().sparkPlan().toString()
    )


def get_executed_plans(job: Callable[[], DataFrame]) -> list[str]:
    """Return the plan of each table the job writes, then its result plan, one node per line."""
    plans = []

    def record_plan(df: DataFrame) -> None:
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    with changed_settings(
        SparkSession.active(), {"spark.sql.maxMetadataStringLength": 1000}
    ):
        with inspected_writes(record_plan):
            record_plan(job())
    return plans


@contextlib.contextmanager
def inspected_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Within this context, call `inspect` on each DataFrame before it is written to Parquet."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, path: str) -> None:
        inspect(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield
