"""Jobs return the same rows whether they read stored final delays or the raw update history."""

import inspect
import shutil

import pytest

from lateline.plans.catalog import JOBS
from lateline.plans.delays import final_delays
from lateline.plans.inputs import Inputs
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def delays_dir(spark, messy_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("delays"))
    final_delays(spark, messy_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def without_history(messy_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("timetable") / "data"
    return str(
        shutil.copytree(
            messy_dir, data_dir, ignore=shutil.ignore_patterns("stop_updates*")
        )
    )


def test_stored_observations_match_those_derived_from_history(
    spark, messy_dir, delays_dir
):
    stored_df, derived_df = (
        Inputs(spark, messy_dir, folder).observed for folder in (delays_dir, None)
    )
    assert stored_df.dtypes == derived_df.dtypes
    assert_same_rows(stored_df, derived_df)


def test_empty_delays_dir_raises(spark, messy_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        JOBS["station_punctuality"](spark, messy_dir, delays_dir=str(tmp_path))
