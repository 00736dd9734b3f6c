from quarry.__main__ import main
from quarry.jobs import available


def test_every_batch_analysis_is_listed():
    jobs = available()
    for name in ["most_volatile_tickers", "patient_summary", "word_count", "message_sentiment",
                 "recommender_mse", "embedding_components", "title_dedup", "mean_age_by_name"]:
        assert name in jobs
    assert "load_quotes" not in jobs and "consolidate_staff" not in jobs


def test_run_writes_the_result(spark, sf_small, tmp_path):
    out = tmp_path / "out"
    assert main(["busiest_trade_dates", "--data", sf_small, "--out", str(out), "--param", "k=3"]) == 0
    assert spark.read.parquet(str(out)).count() == 3
