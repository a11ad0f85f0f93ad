"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most concentrated subset of a group's vectors. It is
computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the
vectors closest to the current estimate and refit on them. C-steps only find a local minimum, so
each group is first hash-partitioned into blocks, and each block is searched from many random
starts. The best result is then refined on the whole group until the determinant stops decreasing.

In each C-step, tasks pre-aggregate their vectors' moments into narrow distance buckets (shells).
Only these partial sums are shuffled, so a skewed group is never collected into one task or sorted.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lateline.llm.scatter import (
    GaussianEstimate,
    chi_square_quantile,
    compute_moments,
    find_min_determinant_subset,
)
from lateline.scaling.joins import splittable_join, union_all
from lateline.storage.scratch import materialize, materialize_result

# A group has converged when a step lowers its log-determinant by less than this.
TOLERANCE = 0.01
# The final estimate is refit on all vectors within this distance quantile of the converged one.
REWEIGHTING_QUANTILE = 0.975
# Number of random starts divided among a group's blocks, and the minimum per block.
N_STARTS = 200
_MIN_STARTS = 10
VECTORS_PER_BLOCK = 2000

_BATCH_ROWS = 256
_MODEL_COLUMNS = ["group", "center", "whitening", "log_determinant"]
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
# `cut` is the squared distance cutoff expected to contain the support.
_ESTIMATE_FIELDS = {
    "group": pa.string(),
    **dict.fromkeys(["scales", "center", "whitening"], _FLOAT_LIST_TYPE),
    **dict.fromkeys(["log_determinant", "cut"], pa.float64()),
}
_STARTS_SCHEMA = pa.schema(_ESTIMATE_FIELDS | {"is_masked": pa.bool_()})
_SHELL_SUMS_SCHEMA = pa.schema(
    _ESTIMATE_FIELDS | {"shells": pa.list_(pa.int64()), "moments": pa.binary()}
)
_STEPS_SCHEMA = pa.schema(_ESTIMATE_FIELDS | {"converged": pa.bool_()})

# Log-distance width of shell 0, which ends at the cutoff. Shells widen away from the cutoff.
_MIN_SHELL_WIDTH = 1e-4
_SHELLS_PER_E = 6
# Sentinel shell id that holds the moment sums for the final reweighted estimate.
_REWEIGHTED = 10**6


def _map_consecutive_groups(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's consecutive rows with the same `group` through `func`."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            _get_batch_row(batch, i) for batch in batches for i in range(len(batch))
        )
        output_rows = (
            row
            for _, group in groupby(input_rows, itemgetter("group"))
            for row in func(group)
        )
        for chunk in batched(output_rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _get_batch_row(batch: pa.RecordBatch, index: int) -> dict:
    values = ((name, batch[name][index]) for name in batch.column_names)
    return {
        name: (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )
        for name, scalar in values
    }


def _estimate_to_row(estimate: GaussianEstimate) -> dict:
    return {**estimate._asdict(), "whitening": estimate.whitening.ravel()}


def _search_initial_estimates(
    dimensions: int, support: float, blocks: Iterator[dict]
) -> Iterator[dict]:
    for block in blocks:
        n_starts = max(N_STARTS // block["n_blocks"], _MIN_STARTS)
        best = find_min_determinant_subset(
            block["vectors"].reshape(-1, dimensions), support, n_starts
        )
        yield {
            "group": block["group"],
            **best._asdict(),
            **_estimate_to_row(best.estimate),
        }


def _sum_shell_moments(dimensions: int, blocks: Iterator[dict]) -> Iterator[dict]:
    """Sum the vectors' moments about the current center for each shell."""
    sums = {}
    reweight_cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, dimensions)
    for block in blocks:
        centered = block.pop("vectors").reshape(-1, dimensions) - block["center"]
        sq_distances = np.square(
            centered @ block["whitening"].reshape(dimensions, -1).T
        ).sum(axis=1)
        order = np.argsort(sq_distances)
        scaled_log_ratios = (
            np.log(np.maximum(sq_distances[order], 1e-12) / block["cut"])
            / _MIN_SHELL_WIDTH
        )
        shells, starts = np.unique(
            np.ceil(_SHELLS_PER_E * np.arcsinh(scaled_log_ratios)), return_index=True
        )
        members = {
            int(shell): order[a:b]
            for shell, (a, b) in zip(shells, pairwise([*starts, None]))
        }
        for shell, selection in (
            members | {_REWEIGHTED: sq_distances <= max(reweight_cutoff, block["cut"])}
        ).items():
            sums[shell] = sums.get(shell, 0) + compute_moments(centered[selection])
    yield {
        **block,
        "shells": list(sums),
        "moments": np.array(list(sums.values())).tobytes(),
    }


def _update_estimate(
    dimensions: int, support: float, parts: Iterator[dict]
) -> Iterator[dict]:
    sums = {}
    for row in parts:
        moments = np.frombuffer(row["moments"]).reshape(
            -1, dimensions + 1, dimensions + 1
        )
        for shell, shell_moments in zip(row["shells"], moments):
            sums[shell] = sums.get(shell, 0) + shell_moments

    def refit(total_moments: np.ndarray, fraction: float) -> dict:
        estimate = GaussianEstimate.of_moments(total_moments, fraction, row["scales"])
        return row | _estimate_to_row(
            estimate._replace(center=row["center"] + estimate.center)
        )

    reweighted = refit(sums.pop(_REWEIGHTED), REWEIGHTING_QUANTILE)
    shells = sorted(sums)
    moments = np.array([sums[shell] for shell in shells])
    counts = moments[:, 0, 0]
    # The shell that straddles the support boundary gets a fractional weight.
    weights = np.clip(
        (math.ceil(support * counts.sum()) - counts.cumsum() + counts) / counts, 0, 1
    )
    updated = refit(np.tensordot(weights, moments, 1), support)
    if row["log_determinant"] - updated["log_determinant"] >= TOLERANCE:
        boundary = np.flatnonzero(weights)[-1]
        log_ratio = _MIN_SHELL_WIDTH * math.sinh(
            (shells[boundary] - 1 + weights[boundary]) / _SHELLS_PER_E
        )
        yield updated | {"cut": row["cut"] * math.exp(log_ratio), "converged": False}
    else:
        yield reweighted | {
            "log_determinant": updated["log_determinant"],
            "converged": True,
        }


def _partition_into_blocks(vectors: DataFrame, fewest: int) -> DataFrame:
    """Hash distinct vectors into one row per block, skipping groups smaller than `fewest`."""
    vectors = materialize(vectors.distinct())
    sizes = vectors.groupBy("group").count().where(col("count") >= fewest)
    sizes = sizes.select(
        "group", ceil(col("count") / VECTORS_PER_BLOCK).alias("n_blocks")
    )
    block_id = pmod(xxhash64("vector"), "n_blocks").alias("block")
    grouped = splittable_join(vectors, sizes, "group").groupBy(
        "group", "n_blocks", block_id
    )
    blocks = grouped.agg(flatten(sort_array(collect_list("vector"))).alias("vectors"))
    return blocks.sortWithinPartitions("group")


def _fit(vectors: DataFrame, dimensions: int, support: float, fewest: int) -> DataFrame:
    blocks = materialize_result(lambda: _partition_into_blocks(vectors, fewest))
    candidates = _map_consecutive_groups(
        blocks, partial(_search_initial_estimates, dimensions, support), _STARTS_SCHEMA
    ).groupBy("group")
    best = F.min(struct("is_masked", "log_determinant", "center", "whitening", "cut"))
    scales = array(*(avg(col("scales")[i]) for i in range(dimensions)))
    initial_estimates = candidates.agg(
        best.alias("best"), scales.alias("scales")
    ).select("*", "best.*")
    # Block and group determinants are not comparable, so treat the first step as an improvement.
    unconverged = initial_estimates.drop("best").withColumn(
        "log_determinant", lit(math.inf)
    )

    converged = []
    while True:
        joined = splittable_join(blocks, unconverged, "group")
        partial_sums = _map_consecutive_groups(
            joined, partial(_sum_shell_moments, dimensions), _SHELL_SUMS_SCHEMA
        )
        shuffled = partial_sums.repartition("group").sortWithinPartitions("group")
        updated = _map_consecutive_groups(
            shuffled, partial(_update_estimate, dimensions, support), _STEPS_SCHEMA
        )
        updated = materialize(updated)
        converged.append(updated.where("converged"))
        if (unconverged := updated.where("not converged")).isEmpty():
            return union_all(converged).select(*_MODEL_COLUMNS)


def fit_mcd(
    vectors: DataFrame, dimensions: int, support: float = 0.6, fewest: int = 1
) -> DataFrame:
    """Fit each group's robust `center` and covariance `whitening` matrix (flattened row-major).

    `vectors` has a non-null string `group` and a `vector` of finite doubles, in any units. The
    estimate is based on the most concentrated `support` fraction of a group's distinct vectors,
    whose `log_determinant` is also returned. Duplicates therefore count only once. Groups with
    fewer than `fewest` distinct vectors are omitted. No iteration limit is needed, since the
    determinant cannot decrease indefinitely.
    """
    if not 0.5 <= support < 1:
        raise ValueError("the support must be at least 0.5 and below 1")
    inputs = vectors.select("group", "vector")
    return materialize_result(lambda: _fit(inputs, dimensions, support, fewest))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def squared_distance(vector: Column, center: Column, whitening: Column) -> Column:
    """Return the squared Mahalanobis distance of a vector from a `fit_mcd` estimate."""

    def whitened_squared_norm(centered: Column) -> Column:
        size = F.size(centered)

        def squared_component(_: Column, row_index: Column) -> Column:
            weights = F.slice(whitening, row_index * size + 1, size)
            return _array_sum(zip_with(weights, centered, lambda w, x: w * x)) ** 2

        return _array_sum(transform(centered, squared_component))

    return transform(
        array(zip_with(vector, center, lambda x, c: x - c)), whitened_squared_norm
    )[0]
