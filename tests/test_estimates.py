"""Tests that sketches stay within their error bounds and models beat their baselines on held-out data."""

import numpy as np
import pandas as pd
import pytest

from hallwatch.catalog import all_jobs, expected_sql, has_expected_sql
from tests.comparing import assert_same_rows, run_sql

CUTOFF_SQL = "(SELECT date_trunc('day', max(arrived_at)) FROM readings)"
MINUTE_MEANS_SQL = f"({expected_sql('minute_means')})"
FEATURE_COLUMNS = ["t_mean", "h_mean"]


def assert_columns_match_sql(result, site, sql):
    expected = run_sql(site, sql)
    assert_same_rows(result.select(expected.column_names), expected)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positive_count = labels.sum()
    return (scores.rank()[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def check_percentiles(result, site):
    floor_readings_sql = f"""SELECT floor_id, date_trunc('hour', event_time) AS hour_start, temperature
        FROM ({expected_sql("sound_temperatures")}) LEFT JOIN sensors USING (sensor_id)"""
    groups = run_sql(
        site,
        f"SELECT floor_id, hour_start, list(temperature) AS values FROM ({floor_readings_sql}) GROUP BY ALL",
    )
    values_by_group = {
        (group["floor_id"], group["hour_start"]): np.array(group["values"])
        for group in groups.to_pylist()
    }
    for row in result.to_pylist():
        values = values_by_group.pop((row["floor_id"], row["hour_start"]))
        assert row["reading_count"] == len(values)
        for column, quantile in (("t_p05", 0.05), ("t_p50", 0.5), ("t_p95", 0.95)):
            assert row[column] in values
            assert (values < row[column]).mean() <= quantile + 0.01 and (
                values <= row[column]
            ).mean() >= quantile - 0.01
    assert not values_by_group


def check_active_sensors(result, site):
    sql = """SELECT CASE WHEN hour IS NOT NULL THEN 'hour' WHEN day IS NOT NULL THEN 'day' ELSE 'all' END AS grain,
            coalesce(hour, day) AS period_start, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
        FROM (SELECT *, date_trunc('hour', arrived_at) AS hour, date_trunc('day', arrived_at) AS day FROM readings)
        WHERE sensor_id IS NOT NULL
        GROUP BY ROLLUP (day, hour)"""
    exact_counts = {
        (row["grain"], row["period_start"]): row
        for row in run_sql(site, sql).to_pylist()
    }
    for row in result.to_pylist():
        expected = exact_counts.pop((row["grain"], row["period_start"]))
        assert row["reading_count"] == expected["readings"]
        assert row["sensor_estimate"] == pytest.approx(
            expected["sensors"], rel=0.05, abs=2
        )
    assert not exact_counts


def check_chatty_sensors(result, site):
    sql = f"""SELECT date_trunc('hour', broker_time) AS hour_start, sensor_id, count(*) AS messages,
            sum(count(*)) OVER (PARTITION BY hour_start)::BIGINT AS total
        FROM ({expected_sql("decoded_sensor_messages")}) WHERE sensor_id IS NOT NULL GROUP BY hour_start, sensor_id"""
    exact_counts = {
        (row["hour_start"], row["sensor_id"]): row
        for row in run_sql(site, sql).to_pylist()
    }
    for row in result.to_pylist():
        expected = exact_counts.pop((row["hour_start"], row["sensor_id"]))
        assert (
            row["hour_total"] == expected["total"]
            and expected["messages"] >= 0.01 * expected["total"]
        )
        assert (
            abs(row["message_estimate"] - expected["messages"])
            <= 0.01 * expected["total"]
        )
    assert all(
        unreported["messages"] < 0.02 * unreported["total"]
        for unreported in exact_counts.values()
    )


def check_clusters(result, site):
    sql = f"""SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS t_mean,
        avg(humidity) AS h_mean FROM ({expected_sql("sound_readings")}) GROUP BY ALL"""
    assert_columns_match_sql(result, site, sql)
    if not len(result):
        return
    pdf = result.to_pandas().sort_values("t_mean")
    scaled_features = pdf[FEATURE_COLUMNS] / pdf[FEATURE_COLUMNS].std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert sorted(pdf.cluster_id.unique()) == list(range(5))
    assert compute_inertia(pdf.cluster_id) <= compute_inertia(
        np.arange(len(pdf)) * 5 // len(pdf)
    )
    centroids = scaled_features.groupby(pdf.cluster_id).mean().to_numpy()
    nearest_cluster = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_cluster == pdf.cluster_id).mean() >= 0.95


def check_forecast(result, site):
    sql = f"""SELECT sensor_id, to_timestamp(now.minute * 60) AS minute_start, now.t_mean AS t_now,
            later.t_mean AS t_actual
        FROM {MINUTE_MEANS_SQL} AS now JOIN {MINUTE_MEANS_SQL} AS later USING (sensor_id)
        WHERE later.minute = now.minute + 5 AND minute_start >= {CUTOFF_SQL}"""
    assert_columns_match_sql(result, site, sql)
    pdf = result.to_pandas()
    assert np.isfinite(pdf.t_forecast).all()
    if len(pdf) >= 1_000:
        assert (pdf.t_forecast - pdf.t_actual).abs().mean() < (
            pdf.t_now - pdf.t_actual
        ).abs().mean()


def check_heat_warning(result, site):
    sql = f"""SELECT sensor_id, to_timestamp(now.minute * 60) AS minute_start, now.t_mean AS t_now,
            max(later.t_mean) >= 40 AS overheats
        FROM {MINUTE_MEANS_SQL} AS now JOIN {MINUTE_MEANS_SQL} AS later USING (sensor_id)
        WHERE later.minute - now.minute BETWEEN 1 AND 10 AND t_now < 40 AND minute_start >= {CUTOFF_SQL}
        GROUP BY ALL"""
    assert_columns_match_sql(result, site, sql)
    pdf = result.to_pandas()
    assert pdf.risk.between(0, 1).all()
    if min(pdf.overheats.sum(), (~pdf.overheats).sum()) >= 500:
        assert roc_auc(pdf.risk, pdf.overheats) > roc_auc(pdf.t_now, pdf.overheats)


def check_fault_scores(result, site):
    sql = f"""SELECT review_id, reviews.sensor_id, count(reading_id) AS reading_count, faulty
        FROM sensor_reviews AS reviews LEFT JOIN readings
            ON readings.sensor_id = reviews.sensor_id AND event_time >= period_start AND event_time < period_end
        WHERE period_start >= {CUTOFF_SQL}
        GROUP BY ALL"""
    assert_columns_match_sql(result, site, sql)
    assert result.to_pandas().fault_score.between(0, 1).all()
    labeled_pdf = result.drop_null().to_pandas()
    if min(labeled_pdf.faulty.sum(), (~labeled_pdf.faulty).sum()) >= 100:
        assert roc_auc(labeled_pdf.fault_score, labeled_pdf.faulty) >= 0.8


CHECKS = {
    "approx_active_sensors": check_active_sensors,
    "approx_chatty_sensors": check_chatty_sensors,
    "approx_hourly_percentiles": check_percentiles,
    "climate_clusters": check_clusters,
    "fault_classifier": check_fault_scores,
    "heat_early_warning": check_heat_warning,
    "temperature_forecast": check_forecast,
}


@pytest.fixture(scope="module")
def sites(large_site, awkward_site, empty_site):
    return {"large": large_site, "tight": awkward_site, "empty": empty_site}


@pytest.fixture(scope="module")
def results(ahead, new_session, sites):
    return ahead(
        lambda name, case: all_jobs()[name](
            new_session(tight=case == "tight"), sites[case]
        ).toArrow()
    )


@pytest.mark.parametrize("case", ["large", "tight", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_estimate_meets_accuracy_requirements(request, results, sites, name, case):
    CHECKS[name](results[request.node.name].result(), sites[case])


def test_every_job_without_expected_sql_has_a_check():
    assert list(CHECKS) == [name for name in all_jobs() if not has_expected_sql(name)]
