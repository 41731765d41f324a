"""Models do not leak future data and handle degenerate training data."""

import pytest
from pyspark.sql import functions as F

from hallwatch.learning.clusters import fit_climate_clusters, assign_clusters
from hallwatch.learning.faults import predict_fault_scores
from hallwatch.learning.forecasts import forecast, heat_risk
from hallwatch.learning.linear import fit_classifier
from hallwatch.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_same_rows, collect_sorted
from tests.sites import MIDNIGHT, at, frame


@pytest.mark.parametrize(
    ("predict", "prediction"), [(forecast, "t_forecast"), (heat_risk, "risk")]
)
def test_future_readings_do_not_leak_into_predictions(
    spark, awkward_site, predict, prediction
):
    readings_df = read_table(spark, awkward_site, "readings")
    temperature = F.col("temperature")
    perturbed_temperature = F.when(
        F.col("event_time") >= at(300), temperature + 9
    ).otherwise(temperature)
    original, perturbed = (
        predict(df)
        .filter(F.col("minute_start") < at(300))
        .select("sensor_id", "minute_start", prediction)
        .toArrow()
        for df in (
            readings_df,
            readings_df.withColumn("temperature", perturbed_temperature),
        )
    )
    assert len(original)
    assert_same_rows(perturbed, original)


def test_last_day_labels_do_not_leak_into_fault_scores(spark, awkward_site):
    readings_df, reviews_df = (
        read_table(spark, awkward_site, name) for name in ("readings", "sensor_reviews")
    )
    flipped_df = reviews_df.withColumn(
        "faulty", F.col("faulty") != (F.col("period_end") > MIDNIGHT)
    )
    assert_same_rows(
        *(
            predict_fault_scores(labels_df, readings_df).drop("faulty").toArrow()
            for labels_df in (reviews_df, flipped_df)
        )
    )


def test_reading_count_is_exact_for_high_frequency_sensor_with_subsecond_period_bounds(
    tight,
):
    rows = [(i, "1", at(i / 10), 30.0, 50.0, at(0)) for i in range(100)]
    readings_df = frame(tight, rows, SCHEMAS["readings"])
    reviews_df = frame(
        tight, [(1, "1", at(0.5), at(2.25), None)], SCHEMAS["sensor_reviews"]
    )
    assert collect_sorted(
        predict_fault_scores(reviews_df, readings_df).select("reading_count")
    ) == [(18,)]


@pytest.mark.parametrize("distinct_points", [1, 3, 6])
def test_no_cluster_is_empty_while_distinct_points_remain(spark, distinct_points):
    humidity_expr = f"double(if(id < {distinct_points}, id, 0)) AS h_mean"
    points_df = spark.range(60).selectExpr(
        "string(id) AS sensor_id", "0 AS hour_start", "20D AS t_mean", humidity_expr
    )
    cluster_ids = collect_sorted(
        assign_clusters(points_df).select("cluster_id").distinct()
    )
    assert cluster_ids == [
        (cluster_id,) for cluster_id in range(min(distinct_points, 5))
    ]


def test_training_raises_if_not_converged_within_max_iterations(spark):
    circle_exprs = "sin(id) AS t_mean", "cos(id) AS h_mean"
    points_df = spark.range(60).selectExpr(
        "string(id) AS sensor_id", "0 AS hour_start", *circle_exprs
    )
    with pytest.raises(RuntimeError, match="settled"):
        assign_clusters(points_df, most_steps=1)
    with pytest.raises(RuntimeError, match="converged"):
        fit_classifier(
            points_df, ["t_mean", "h_mean"], F.col("t_mean") > 0.3, most_steps=1
        )


def test_centroids_are_written_in_original_units(spark, tmp_path):
    measurements = [(20.0, 30.0), (21.0, 32.0), (40.0, 70.0)]
    rows = [(i, str(i), at(0), *pair, at(0)) for i, pair in enumerate(measurements)]
    fit_climate_clusters(
        frame(spark, rows, SCHEMAS["readings"]), f"{tmp_path}/centres", cluster_count=2
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/centres").drop("cluster_id")
    ) == [(20.5, 31, 2), (40, 70, 1)]
