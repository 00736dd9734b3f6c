"""Round trips: write a table in each row format, read it back with the readers."""

from pyspark.sql import functions as F

from quarry.sources import files
from quarry.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_with_header_round_trip(spark, sf_small, tmp_path):
    flowers = read_table(spark, sf_small, "flowers")
    flowers.write.option("header", True).csv(str(tmp_path / "f"))
    typed = files.scan_csv(spark, str(tmp_path / "f"), flowers.schema)
    assert _rows(typed) == _rows(flowers)
    inferred = files.scan_csv(spark, str(tmp_path / "f"))
    assert inferred.columns == flowers.columns and inferred.count() == flowers.count()


def test_positional_csv_round_trip(spark, sf_small, tmp_path):
    flowers = read_table(spark, sf_small, "flowers").drop("flower_id").where("label IS NOT NULL")
    flowers.write.csv(str(tmp_path / "iris"))
    back = files.scan_csv_positional(spark, str(tmp_path / "iris"), flowers.columns,
                                     schema="a double, b double, c double, d double, e string")
    assert back.columns == flowers.columns and _rows(back) == _rows(flowers)


def test_json_round_trips(spark, sf_small, tmp_path):
    sal = read_table(spark, sf_small, "salaries")
    sal.write.json(str(tmp_path / "s"), ignoreNullFields=False)
    assert _rows(files.scan_json_typed(spark, str(tmp_path / "s"), "e_id bigint, salary bigint")) == _rows(sal)
    inferred = files.scan_json(spark, str(tmp_path / "s"))
    assert sorted(inferred.columns) == ["e_id", "salary"] and inferred.count() == sal.count()
    # a declared field the file lacks reads as NULL
    extra = files.scan_json_typed(spark, str(tmp_path / "s"), "e_id bigint, salary bigint, bonus bigint")
    assert extra.where("bonus IS NOT NULL").count() == 0


def test_tab_separated_ratings(spark, sf_small, tmp_path):
    r = read_table(spark, sf_small, "ratings")
    r.write.option("sep", "\t").csv(str(tmp_path / "u"))
    assert _rows(files.scan_ratings(spark, str(tmp_path / "u"))) == _rows(r)


def test_text_and_sql_over(spark, tmp_path):
    (tmp_path / "t.txt").write_text("um dois\ntres\n", encoding="utf-8")
    lines = files.scan_text(spark, str(tmp_path / "t.txt"))
    out = files.sql_over(spark, "SELECT value, length(value) AS n FROM lines ORDER BY value", lines=lines)
    assert [tuple(r) for r in out.collect()] == [("tres", 4), ("um dois", 7)]


def test_literal_rows_keep_nulls_and_repeats(spark):
    rows = [("weir-3", None), ("weir-3", None), (None, 12)]
    df = files.from_rows(spark, rows, "gauge string, level_cm bigint")
    assert df.dtypes == [("gauge", "string"), ("level_cm", "bigint")]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(rows, key=str)


def test_content_key_follows_the_rows(spark):
    from quarry.sources.tables import content_key
    stars = spark.createDataFrame([(1, 4.0), (2, None), (2, None)], "film int, stars double")
    assert content_key(stars) == content_key(stars.repartition(3))
    assert content_key(stars) != content_key(stars.distinct())
    assert content_key(stars) != content_key(stars.fillna(1.0))
    assert content_key(stars.limit(0)) == content_key(stars.where("film > 9"))
