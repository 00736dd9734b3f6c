"""Streaming sources and jobs on small files written by the tests: streams equal batch."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from quarry.sources import files
from quarry.streaming import feed as feed_jobs
from quarry.streaming import sources
from quarry.streaming.sinks import final_state, run_until_done, sink_batches


def _drain(df, mode, tmp, keys=()):
    out, ckpt = str(tmp / "out"), str(tmp / "ckpt")
    run_until_done(sink_batches(df, out, ckpt, mode, trigger="available-now"))
    return final_state(df.sparkSession, out, mode, keys)


def test_text_stream_word_count_equals_batch(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    texts = ["a  b", "b c ", "", "Ação a"]
    for i, t in enumerate(texts):
        (src / f"part-{i}.txt").write_text(t + "\n", encoding="utf-8")
    stream = sources.stream_text(spark, str(src), files_per_trigger=1)
    counts = stream.select(F.explode(F.split("value", " ", -1)).alias("word")).groupBy("word").count()
    got = {r.word: r["count"] for r in _drain(counts, "update", tmp_path, ["word"]).collect()}
    want = {}
    for t in texts:
        for w in t.split(" "):
            want[w] = want.get(w, 0) + 1
    assert got == want


def test_csv_stream_sliding_windows(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    # made-up timed words; the timestamps are quoted because the delimiter is a colon
    (src / "a.csv").write_text('timestamp:word\n"2024-01-01 00:01:00":x\n"2024-01-01 00:07:00":x\n', encoding="utf-8")
    (src / "b.csv").write_text('timestamp:word\n"2024-01-01 00:03:00":y\n', encoding="utf-8")
    stream = sources.stream_csv(spark, str(src), "timestamp timestamp, word string", sep=":")
    counts = (stream.groupBy(F.window("timestamp", "10 minutes", "5 minutes").alias("w"), "word").count()
              .select(F.date_format("w.start", "HH:mm").alias("start"), "word", "count"))
    got = sorted(tuple(r) for r in _drain(counts, "complete", tmp_path).collect())
    # each event lies in two half-open windows starting every five minutes
    assert got == sorted([("23:55", "x", 1), ("23:55", "y", 1), ("00:00", "x", 2), ("00:00", "y", 1),
                          ("00:05", "x", 1)])


def test_socket_source_is_declared_lazily(spark):
    df = sources.stream_socket(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value"]


def test_feed_ranking_numbers_every_word(spark, tmp_path):
    # made-up relayed messages
    rows = pd.DataFrame({"msg_id": [1, 2, 3], "received_at": pd.to_datetime(["2024-03-01"] * 3, utc=True),
                         "payload": ['{"text": "b a a"}', '{"text": "c b a"}', "{bad"]})
    folder = tmp_path / "feed"
    files.from_rows(spark, rows, "msg_id bigint, received_at timestamp, payload string").write.parquet(str(folder))
    counts = feed_jobs.word_counts(feed_jobs.feed_stream(spark, str(folder)))
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    run_until_done(sink_batches(counts, out, ckpt, "complete", trigger="available-now", transform=feed_jobs.rank_words))
    ranked = [tuple(r) for r in final_state(spark, out, "complete").orderBy("rank").collect()]
    assert ranked == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]


def test_generated_tables_are_reproducible(spark):
    a = files.random_table(spark, 1000, seeds=(10, 27), num_partitions=3).collect()
    b = files.random_table(spark, 1000, seeds=(10, 27), num_partitions=7).collect()
    assert a == b and all(0 <= r.uniform_10 < 1 for r in a)
    lines = files.random_number_lines(spark, 50, per_line=10, lo=0, hi=10).collect()
    values = [int(v) for r in lines for v in r.value.split(" ")]
    assert len(values) == 500 and min(values) >= 0 and max(values) <= 10


def test_live_and_parquet_sinks(spark, tmp_path):
    from quarry.streaming.sinks import sink_live, sink_parquet
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("x y\ny\n", encoding="utf-8")
    lines = sources.stream_text(spark, str(src))
    counts = lines.select(F.explode(F.split("value", " ")).alias("w")).groupBy("w").count()
    run_until_done(sink_live(counts, "complete", str(tmp_path / "c1"), fmt="console", trigger="available-now"))
    run_until_done(sink_parquet(lines, str(tmp_path / "out"), str(tmp_path / "c2"), trigger="available-now"))
    # a second start over the same checkpoint adds nothing
    run_until_done(sink_parquet(lines, str(tmp_path / "out"), str(tmp_path / "c2"), trigger="available-now"))
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["x y", "y"]


def test_windowed_counts_with_lateness_bound(spark, tmp_path):
    rows = pd.DataFrame({"msg_id": [1, 2], "received_at": pd.to_datetime(["2024-03-01 00:01", "2024-03-01 00:02"], utc=True),
                         "payload": ['{"text": "a"}', '{"text": "a b"}']})
    folder = tmp_path / "feed"
    files.from_rows(spark, rows, "msg_id bigint, received_at timestamp, payload string").write.parquet(str(folder))
    counts = feed_jobs.windowed_word_counts(feed_jobs.feed_stream(spark, str(folder)), lateness="1 hour")
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    run_until_done(sink_batches(counts, out, ckpt, "complete", trigger="available-now"))
    got = {(r.word, r["count"]) for r in final_state(spark, out, "complete").collect()}
    assert got == {("a", 2), ("b", 1)}


def test_each_trigger_publishes_running_sentiment_totals(spark, tmp_path):
    from quarry.streaming import feed
    from quarry.streaming.sinks import final_state, run_until_done, sink_running
    from tests.test_operators import large_lexicon
    lexicon = large_lexicon(spark)
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))

    def deliver(*words):
        """Made-up messages in a new file, and the totals the stream then publishes."""
        rows = [(1, datetime(2024, 3, 1), f'{{"text": "{w}"}}') for w in words] + [(2, datetime(2024, 3, 1), '{"text": ')]
        spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = feed.feed_stream(spark, source)
        run_until_done(sink_running(stream, out, state, lambda before, batch: feed.sentiment_totals(before, batch, lexicon)))
        last = final_state(spark, out, "complete")
        assert {r.label: r.mean_polarity for r in feed.sentiment_summary(last).collect()}.keys() == {r.label for r in last.collect()}
        return {r.label: (r.messages, r.polarity) for r in last.where("changed").collect()}

    assert deliver("xaaaaa") == {"positivo": (1, 0.5)}
    assert deliver("xaaaab", "xaaaaa") == {"negativo": (1, -0.5), "positivo": (2, 1.0)}
    assert deliver("xaaaab") == {"negativo": (2, -1.0)}
    replayed = feed.sentiment_totals(spark.read.parquet(f"{out}/batch_id=1"), feed_batch(spark, "xaaaab"), lexicon)
    assert {(r.label, r.messages) for r in replayed.where("changed").collect()} == {("negativo", 2)}


def feed_batch(spark, word):
    return spark.createDataFrame([(1, datetime(2024, 3, 1), f'{{"text": "{word}"}}')], "msg_id long, received_at timestamp, payload string")


def test_a_word_that_was_rare_enters_the_ranking_with_its_full_count(spark, tmp_path):
    from quarry.streaming import files as jobs
    from quarry.streaming.sinks import final_state, run_until_done, sink_running
    source, out, state = (tmp_path / name for name in ("in", "out", "state"))
    batches = {"lang=en": ["a a a b b late", "b  late", "late late\rx late c"], "lang=pt": ["um", "um dois", "dois dois"]}
    expected = {}
    for step in range(3):
        for folder, lines in batches.items():
            (source / folder).mkdir(parents=True, exist_ok=True)
            (source / folder / f"{step}.txt").write_text(lines[step] + "\n", newline="")
            for word in lines[step].split(" "):
                key = (folder[5:], word)
                expected[key] = expected.get(key, 0) + 1
        counts = jobs.word_counts_by_language(sources.stream_text(spark, str(source), line_end="\n"))
        run_until_done(sink_running(counts, str(out), str(state), lambda before, batch: jobs.top_words(before, batch, k=2), "update"))
        found = {(r.lang, r.rank, r.word, r["count"]) for r in final_state(spark, str(out), "complete").collect()}
        best = {lang: sorted((-n, w) for (own, w), n in expected.items() if own == lang)[:2] for lang in ("en", "pt")}
        assert found == {(lang, i + 1, w, -n) for lang, top in best.items() for i, (n, w) in enumerate(top)}


def test_a_late_file_adds_volume_but_never_an_older_price(spark, tmp_path):
    from quarry.streaming import files as jobs
    from quarry.streaming.sinks import final_state, run_until_done, sink_batches
    source, out, state = (tmp_path / name for name in ("in", "out", "state"))
    source.mkdir()
    files = ['2024-01-05,9.5,10,"A, ""B"" "\n2024-01-05,9.5,10,"A, ""B"" "\n2024-01-02,1,,NV\n', '2024-01-03,7,5,"A, ""B"" "\n', '2024-01-09,8,,"A, ""B"" "\n']
    prices = []
    for step, rows in enumerate(files):
        (source / f"{step}.csv").write_text(f"date,close,volume,name\n{rows}")
        bars = sources.stream_csv(spark, str(source), "date date, close double, volume long, name string")
        run_until_done(sink_batches(jobs.latest_quotes(bars), str(out), str(state), "update"))
        latest = {r.name: (str(r.last_date), r.last_close, r.total_volume) for r in final_state(spark, str(out), "update", ["name"]).collect()}
        assert latest["NV"] == ("2024-01-02", 1.0, None)
        prices.append(latest['A, "B" '])
    assert prices == [("2024-01-05", 9.5, 20), ("2024-01-05", 9.5, 25), ("2024-01-09", 8.0, 25)]


def test_archive_keeps_each_message_once_across_restarts(spark, tmp_path):
    """The messages are made up for the test."""
    from quarry.streaming.archive import archive_feed, read_archive

    def deliver(part, rows):
        frame = spark.createDataFrame([(i, datetime(2024, 3, day), p) for i, day, p in rows], feed_jobs.FEED_SCHEMA)
        frame.coalesce(1).write.parquet(str(tmp_path / "in" / part))
        queries = archive_feed(feed_jobs.feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "archive"),
                               str(tmp_path / "rejected"), str(tmp_path / "ckpt"), trigger="available-now")
        for query in queries:
            run_until_done(query)
        return sorted((r.msg_id, r.received_at.day, r.created_at and r.created_at.hour, r.lang, r.handle, r.text, r.deliveries)
                      for r in read_archive(spark, str(tmp_path / "archive")).collect())

    late = '{"text": " Oi ", "lang": "pt", "user": {"handle": "ana"}, "created_at": "2024-03-01T07:00:00Z"}'
    assert deliver("a", [(1, 5, '{"text": "b", "lang": 3, "user": "x", "created_at": "soon"}'), (2, 5, '{"text": 1}'), (3, 5, None)]) \
        == [(1, 5, None, None, None, "b", 1)]
    assert deliver("b", [(1, 4, late), (1, 5, '{"text": "a"}'), (2, 6, '{"text": "ok"} x')]) == [(1, 4, 7, "pt", "ana", " Oi ", 3)]
    assert sorted(r.msg_id for r in spark.read.parquet(str(tmp_path / "rejected")).collect()) == [2, 2, 3]
