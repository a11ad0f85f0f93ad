"""Size tasks by row count.

Spark sizes tasks by compressed bytes. Updates compress so well that a default-sized partition
holds many millions of rows, more than a task can sort or aggregate in memory.
"""

import math

from pyspark.sql import DataFrame

TASK_ROWS_SETTING = "spark.lateline.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the task count from the total rows in `tables`, which must be cheap to count."""
    spark = tables[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    n_tasks = math.ceil(sum(df.count() for df in tables) / rows_per_task)
    return max(n_tasks, spark.sparkContext.defaultParallelism)
