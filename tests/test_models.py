"""Tests for model quality on holdout days and for data leakage from those days."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lateline.analytics.observations import observations
from lateline.models import clusters, final_delay, run_risk
from lateline.models.holdout import EmptyTrainingSetWarning
from lateline.plans import models
from lateline.plans.inputs import Inputs
from tests.support.builders import (
    at_minute,
    assign_snapshot_ids,
    make_input_df,
    update,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_dicts, run_sql

KEY_COLUMNS = ["start_date", "trip_id", "station_id"]
SPLIT_DATE = models.FIRST_SCORED_DAY


def observed(data_dir: str):
    return run_sql("observations", data_dir).to_pandas()


def filter_scored_days(pdf):
    return pdf[pdf.service_date.notna() & (pdf.start_date >= "20240326")]


def expected_examples(data_dir: str):
    forecasts_pdf = run_sql("forecasts", data_dir).to_pandas()
    sorted_pdf = forecasts_pdf.sort_values(
        ["captured_at", "snapshot_id", "entity_pos", "update_pos"]
    )
    joined_pdf = sorted_pdf.drop_duplicates(KEY_COLUMNS).merge(
        filter_scored_days(observed(data_dir)), on=KEY_COLUMNS
    )
    in_range = joined_pdf.delay_s_x.between(-3600, 3600) & joined_pdf.delay_s_y.between(
        -3600, 3600
    )
    examples_pdf = joined_pdf[
        in_range & (joined_pdf.captured_at_x < joined_pdf.captured_at_y)
    ]
    return examples_pdf[[*KEY_COLUMNS, "delay_s_x", "delay_s_y"]].values.tolist()


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def perturb_delays(updates_df, condition):
    perturbed_arrival = col("arrival").withField("delay", col("arrival.delay") + 200)
    return updates_df.withColumn(
        "arrival", when(condition, perturbed_arrival).otherwise(col("arrival"))
    )


def test_predictions_have_lower_rmse_than_first_forecast(spark, sample_dir):
    result_pdf = models.predict_final_delay(spark, sample_dir).toPandas()
    examples = result_pdf.drop(columns="predicted_s").values.tolist()
    assert_same_rows(examples, expected_examples(sample_dir))
    baseline_rmse = root_mean_square(
        result_pdf.first_delay_s - result_pdf.final_delay_s
    )
    assert (
        root_mean_square(result_pdf.predicted_s - result_pdf.final_delay_s)
        < 0.9 * baseline_rmse
    )


def test_predictions_are_finite_for_all_messy_examples(spark, messy_dir):
    result_df = models.predict_final_delay(spark, messy_dir).where(
        "abs(predicted_s) <= 3600"
    )
    assert_same_rows(result_df.drop("predicted_s"), expected_examples(messy_dir))


def test_later_updates_do_not_leak_into_predictions(spark, tiny_dir):
    updates_df = Inputs(spark, tiny_dir).stop_updates
    first_seen = (
        run_sql("forecasts", tiny_dir)
        .to_pandas()
        .groupby(KEY_COLUMNS)
        .captured_at.min()
    )
    original_pdf = (
        final_delay.predict_final_delay(updates_df, SPLIT_DATE)
        .toPandas()
        .set_index(KEY_COLUMNS)
    )
    cutoff = first_seen[original_pdf.index].quantile(0.5, interpolation="lower")
    after_cutoff = (col("start_date") >= "20240326") & (
        col("captured_at") > cutoff.to_pydatetime()
    )
    perturbed_pdf = final_delay.predict_final_delay(
        perturb_delays(updates_df, after_cutoff), SPLIT_DATE
    ).toPandas()

    joined_pdf = original_pdf.join(
        perturbed_pdf.set_index(KEY_COLUMNS), how="inner", rsuffix="_altered"
    )
    pre_cutoff_pdf = joined_pdf[first_seen[joined_pdf.index] <= cutoff]
    assert (pre_cutoff_pdf.final_delay_s != pre_cutoff_pdf.final_delay_s_altered).any()
    assert np.allclose(pre_cutoff_pdf.predicted_s, pre_cutoff_pdf.predicted_s_altered)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_risk_model_scores_every_holdout_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    max_delays = (
        filter_scored_days(observed(data_dir))
        .groupby(["start_date", "trip_id"])
        .delay_s.max()
    )
    result_df = models.late_run_risk(spark, data_dir).where("p_late BETWEEN 0 AND 1")
    assert_same_rows(
        result_df.drop("p_late"),
        [(*run_key, delay >= 120) for run_key, delay in max_delays.items()],
    )


def test_risk_ranks_late_runs_higher_and_is_calibrated(spark, sample_dir):
    result_pdf = models.late_run_risk(spark, sample_dir).toPandas()
    late_scores = result_pdf.p_late[result_pdf.was_late].values
    punctual_scores = result_pdf.p_late[~result_pdf.was_late].values
    roc_auc = (np.sign(late_scores[:, None] - punctual_scores).mean() + 1) / 2
    assert roc_auc > 0.6
    assert result_pdf.p_late.mean() == pytest.approx(
        result_pdf.was_late.mean(), abs=0.1
    )


def test_holdout_delays_do_not_leak_into_risk_scores(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    perturbed_df = perturb_delays(inputs.stop_updates, col("start_date") >= "20240326")
    update_dfs = inputs.stop_updates, perturbed_df
    observation_dfs = map(observations, update_dfs)
    risk_dfs = [
        run_risk.late_run_risk(df, inputs.timetable, SPLIT_DATE)
        for df in observation_dfs
    ]
    assert risk_dfs[0].select("p_late").distinct().count() > 1
    assert_same_rows(*(df.drop("was_late") for df in risk_dfs))


@pytest.fixture
def three_days(spark, tmp_path) -> str:
    """Write updates for 15-17 January for two daily trips forecast on time, one of which ends late."""
    updates = [
        update(trip, "A", delay_s, at_minute(1440 * day + 15 * poll))
        for day in range(3)
        for trip, delays in (("late", (0, 300)), ("punctual", (0, 60)))
        for poll, delay_s in enumerate(delays)
    ]
    return write_tables(tmp_path, stop_updates=assign_snapshot_ids(updates))


def test_models_fit_small_training_set(spark, three_days):
    predictions_df = models.predict_final_delay(spark, three_days, date(2024, 1, 17))
    assert [
        row["predicted_s"] for row in collect_dicts(predictions_df)
    ] == pytest.approx([180, 180])
    risk_df = models.late_run_risk(spark, three_days, date(2024, 1, 17))
    late, punctual = collect_dicts(risk_df.orderBy("trip_id"))
    assert late["p_late"] > 0.5 > punctual["p_late"]


@pytest.mark.parametrize("trip", ["late", "punctual"])
def test_risk_model_fits_single_training_run(spark, three_days, trip):
    inputs = Inputs(spark, three_days)
    updates_df = inputs.stop_updates.where(col("trip_id") == trip)
    observations_df = observations(updates_df)
    risks = collect_dicts(
        run_risk.late_run_risk(observations_df, inputs.timetable, date(2024, 1, 16))
    )
    assert [row["p_late"] > 0.5 for row in risks] == [trip == "late"] * 2


@pytest.mark.parametrize("job", [models.predict_final_delay, models.late_run_risk])
def test_empty_training_set_warns_and_scores_all_rows(spark, three_days, job):
    with pytest.warns(EmptyTrainingSetWarning):
        assert job(spark, three_days, date(2024, 1, 15)).dropna().count() == 6


def test_clusters_explain_most_variance_between_stations(spark, sample_dir):
    result_pdf = models.station_delay_clusters(spark, sample_dir).toPandas()
    bin_edges = [-np.inf, 0, 120, 300, np.inf]
    expected_profiles = [
        (station, len(delays), *(np.histogram(delays, bin_edges)[0] / len(delays)))
        for station, delays in observed(sample_dir).groupby("station_id").delay_s
        if len(delays) >= 10
    ]
    assert_same_rows(
        result_pdf.drop(columns="cluster").values.tolist(), expected_profiles
    )

    shares = result_pdf[clusters.SHARE_COLUMNS]
    squared_residuals = (
        shares - shares.groupby(result_pdf.cluster).transform("mean")
    ) ** 2
    assert (
        squared_residuals.values.sum()
        < 0.5 * ((shares - shares.mean()) ** 2).values.sum()
    )
    lateness_by_cluster = (shares @ np.arange(4)).groupby(result_pdf.cluster).mean()
    assert list(lateness_by_cluster.sort_values().index) == [0, 1, 2, 3]


def test_identical_profiles_share_cluster_with_few_stations(spark):
    delays = {"A": 0, "B": 119, "C": 300}
    updates = [
        update(f"T{n}", station, delays[station])
        for station in delays
        for n in range(10)
    ]
    updates_df = make_input_df(spark, "stop_updates", assign_snapshot_ids(updates))
    result_df = clusters.cluster_stations_by_delay(observations(updates_df))
    assert_same_rows(
        result_df.select("station_id", "cluster"), [("A", 0), ("B", 0), ("C", 1)]
    )


def test_detects_injected_incident_and_ignores_baseline_delays(spark, tmp_path):
    rng = random.Random(0)

    def generate_delay(line, hour, trip, station):
        baseline_delay = rng.randint(0, 90) + (900 if line == "always late" else 0)
        is_incident = line == "calm" and hour in (30, 31) and station != "A"
        is_outlier_run = (hour, trip) == (10, 0)
        is_off_by_one_day = hour == 40
        return (
            baseline_delay
            + 900 * is_incident
            + 2000 * is_outlier_run
            + 86_400 * is_off_by_one_day
        )

    lines = ("calm", "always late")
    data_dir = write_tables(
        tmp_path,
        routes=[{"route_id": line, "route_short_name": line} for line in lines],
        trips=[
            {"trip_id": f"{line} {hour} {trip}", "route_id": line}
            for line in lines
            for hour in range(24)
            for trip in range(4)
        ],
        stop_updates=assign_snapshot_ids(
            [
                update(
                    f"{line} {hour % 24} {trip}",
                    station,
                    delay,
                    at_minute(60 * hour + 15 * trip),
                )
                for line in lines
                for hour in range(72)
                for trip in range(4)
                for station in "ABC"
                for delay in [generate_delay(line, hour, trip, station)]
            ]
        ),
    )
    result_df = models.disruption_detection(spark, data_dir)
    incident_columns = ["line_name", "incident_no", "started_at", "ended_at"]
    actual_df = result_df.select(*incident_columns, "station_id", "n_arrivals")
    assert_same_rows(
        actual_df,
        [("calm", 1, at_minute(30 * 60), at_minute(32 * 60), s, 8) for s in "BC"],
    )


def test_incidents_are_rare_and_have_consistent_time_bounds(spark, sample_dir):
    rows = collect_dicts(models.disruption_detection(spark, sample_dir))
    assert 0 < sum(row["n_arrivals"] for row in rows) < 0.05 * len(observed(sample_dir))
    for row in rows:
        assert row["started_at"] <= row["first_hour"] <= row["last_hour"]
        assert row["last_hour"] + timedelta(hours=1) <= row["ended_at"]
        assert row["normal_delay_s"] < row["unusual_from_s"] <= row["peak_delay_s"]


def test_incidents_have_no_duplicate_stations_on_messy_data(spark, messy_dir):
    rows = collect_dicts(models.disruption_detection(spark, messy_dir, min_score=0.0))
    assert len(
        {(r["line_name"], r["incident_no"], r["station_id"]) for r in rows}
    ) == len(rows)
