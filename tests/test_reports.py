"""Whole-job reports: every step equals the standalone query it summarises."""

import json

from pyspark.sql import functions as F

from quarry.plans import passengers, patients, shoppers


def _as_rows(df):
    return json.loads(df.agg(F.to_json(F.collect_list(F.struct(*df.columns)))).collect()[0][0])


def _same(a, b):
    key = lambda d: json.dumps(d, sort_keys=True)
    return sorted(a, key=key) == sorted(b, key=key)


def test_stroke_report_steps(spark, sf_mid):
    report = {r.topic: json.loads(r.answer) for r in patients.stroke_study_report(spark, sf_mid).collect()}
    for topic, fn in [("table shape", patients.patient_table_shape), ("summary", patients.patient_summary),
                      ("stroke by work type", patients.stroke_by_work_type),
                      ("stroke top ages", patients.stroke_top_ages), ("means by stroke", patients.means_by_stroke),
                      ("numeric tree", patients.stroke_tree_numeric), ("mixed tree", patients.stroke_tree_mixed),
                      ("mixed tree explained", patients.stroke_tree_explain)]:
        assert _same(report[topic], _as_rows(fn(spark, sf_mid))), topic


def test_shopper_report_steps(spark, sf_mid):
    report = {r.topic: json.loads(r.answer) for r in shoppers.shopper_segmentation_report(spark, sf_mid).collect()}
    for topic, fn in [("profile", shoppers.shopper_profile), ("box stats", shoppers.shopper_box_stats),
                      ("histograms", shoppers.shopper_histograms),
                      ("correlation by genre", shoppers.shopper_correlation_by_genre),
                      ("segment profile", shoppers.shopper_segment_profile)]:
        assert _same(report[topic], _as_rows(fn(spark, sf_mid))), topic


def test_passenger_exploration_steps(spark, sf_mid):
    report = {r.topic: json.loads(r.answer) for r in passengers.passenger_exploration(spark, sf_mid).collect()}
    assert _same(report["mean fare by class"], _as_rows(passengers.mean_fare_by_class(spark, sf_mid)))
    assert _same(report["largest families"], _as_rows(passengers.largest_families(spark, sf_mid, 5)))
    fares = [r["fare"] for r in report["top fares"]]
    assert fares == sorted(fares, reverse=True) and len(fares) == 5
    total = spark.read.parquet(f"{sf_mid}/passengers.parquet").count()
    assert report["cleaned"] == [{"rows": total, "missing_ports": 0}]


def test_visits_across_clock_intervals(spark, tmp_path):
    from quarry.plans import logs

    # made-up lines: 11:29 and 11:59 are exactly 30 minutes apart, 12:29:01 is one second too late
    times = [("2024-03-01 11:29:00", 200, "b"), ("2024-03-01 11:29:00", 500, None), ("2024-03-01T11:59:00Z", 404, "a"),
             ("2024-03-01 12:29:01", 200, None), ("soon", 200, "c")]
    rows = [("h", t, reply, None, request) for t, reply, request in times] + [(None, times[0][0], 200, 1, "d")]
    spark.createDataFrame(rows, "host string, timestamp string, http_reply int, bytes bigint, request string") \
        .write.parquet(str(tmp_path / "access_logs.parquet"))
    visits = logs.log_visits(spark, str(tmp_path)).orderBy("started_at").collect()
    assert [(str(v.started_at)[11:], str(v.ended_at)[11:], v.requests, v.failed, v.total_bytes, v.first_request) for v in visits] == [
        ("11:29:00", "11:59:00", 3, 2, 0, "b"), ("12:29:01", "12:29:01", 1, 0, 0, None)]
