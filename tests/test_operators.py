"""Operators on small rows built here, odd rows included (NULLs, NaN, repeats, empty text)."""

import math
import random

from pyspark.sql import functions as F

from quarry.functions.text import fold_accents_expr, tokens_by_space, tokens_by_whitespace
from quarry.operators import relational as rel
from quarry.operators import sentiment as S
from quarry.operators import stats
from quarry.operators.cleaning import deduplicate, fill_mean
from quarry.plans import staff
from quarry.streaming.logs import parse_event_time


def brute_quantile(values, p):
    v = sorted(values)
    r = max(math.ceil(p * len(v)), 1)
    return v[r - 1]


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randint(1, 60)):
            rows.append((g, rnd.choice([None, 1.0, 2.5, 2.5, float(rnd.randint(0, 30))])))
    rows.append(("solo", 4.0))
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {(r.g, r.column_name): r for r in stats.exact_quantiles(df, ["x"], stats.QUARTILES, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = [x for gg, x in rows if gg == g and x is not None]
        if not vals:
            continue
        r = got[(g, "x")]
        assert (r.q1, r.median, r.q3) == tuple(brute_quantile(vals, p) for p in (0.25, 0.5, 0.75))


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 501).alias("v"), F.col("id"))
    out = rel.global_row_number(df.repartition(7), [F.col("v").desc(), F.col("id").asc()], "rank").collect()
    ranked = sorted(out, key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    assert [r.v for r in ranked] == sorted((r.v for r in out), reverse=True)


def test_crosstab_lists_every_pair_with_nulls(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "x"), ("b", "y"), ("a", "x")], "w string, s string")
    got = {(r.w, r.s): r.rows for r in stats.crosstab(df, "w", "s").collect()}
    assert len(got) == 3 * 3
    assert got[("a", "x")] == 2 and got[("a", None)] == 1 and got[(None, "x")] == 1 and got[("b", "x")] == 0
    assert sum(got.values()) == 5


def test_profile_counts_nan_apart_from_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, s string")
    rows = {r.column_name: r for r in stats.missing_counts(df).collect()}
    assert (rows["x"].nulls, rows["x"].nans) == (1, 1)
    assert (rows["s"].nulls, rows["s"].nans) == (1, 0)
    assert rows["x"].rows == 3 and rows["x"].columns == 2 and rows["x"].data_type == "double"


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0), (10.0, None), (3.0, 5.0)], "a double, c double")
    rows = {(r.column_name, r.bin): r for r in stats.histogram(df, ["a", "c"], bins=5).collect()}
    assert rows[("a", 5)].rows == 2 and rows[("a", 2)].rows == 1 and rows[("a", 1)].rows == 1
    assert sum(r.rows for k, r in rows.items() if k[0] == "a") == 4
    assert rows[("c", 1)].rows == 3 and rows[("c", 1)].lower == rows[("c", 1)].upper == 5.0


def test_box_stats_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    r = stats.box_stats(df, ["x"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert r.iqr == 2.0 and r.upper_fence == 7.0 and r.outliers == 1


def test_correlation_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, None)], "a double, b double")
    r = stats.correlation(df, "a", "b").collect()[0]
    assert r.pairs == 2 and r.corr is None
    r = stats.correlation(df, "a", "a").collect()[0]
    assert r.pairs == 3 and math.isclose(r.corr, 1.0)


def test_frequent_items_need_more_than_the_share(spark):
    """Of ten parcels, four go by boat (exactly the share) and five weigh two kilos."""
    ways = ["boat"] * 4 + ["rail", "rail", "road", "road", "air", None]
    kilos = [2, 2, 2, 7, None, 2, 2, 9, 4, 5]
    df = spark.createDataFrame(list(zip(ways, kilos)), "way string, kilos int")
    got = [(r.column_name, r.value, r.rows) for r in stats.frequent_items(df, ["way", "kilos"], 0.4).collect()]
    assert got == [("kilos", "2", 5)]
    assert [(r.way, r.kilos, r.rows) for r in stats.frequent_combinations(df, ["way", "kilos"], 0.25).collect()] == [("boat", 2, 3)]


def test_tokenisers(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("x y\tz\nw",), (None,)], "t string")
    by_space = [r[0] for r in df.select(tokens_by_space(F.col("t"))).collect()]
    assert by_space[0] == ["", "a", "", "b", ""] and by_space[1] == [""] and by_space[3] is None
    ws = [r[0] for r in df.select(tokens_by_whitespace(F.col("t"))).collect()]
    assert ws[0] == ["a", "b"] and ws[1] == [] and ws[2] == ["x", "y", "z", "w"]


def test_fold_accents_laws(spark):
    texts = ["Ação Índio ÇÃO", "plain ascii!", "straße", "ñandú 😀 über", "Ørsted łódź"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r[0] for r in df.select(fold_accents_expr(F.col("t"))).collect()]
    assert once[0] == "Acao Indio CAO" and once[1] == "plain ascii!" and once[2] == "strasse"
    assert once[3] == "nandu 😀 uber" and once[4] == "Orsted lodz"
    twice = [r[0] for r in spark.createDataFrame([(t,) for t in once], "t string")
             .select(fold_accents_expr(F.col("t"))).collect()]
    assert twice == once


def test_event_time_formats(spark):
    # made-up log timestamps in every accepted and rejected form
    cases = [("2024-03-01 10:00:00", "2024-03-01 10:00:00"), ("2024-03-01T10:00:00Z", "2024-03-01 10:00:00"),
             ("2024-03-01T10:00:00.25Z", "2024-03-01 10:00:00.25"), ("2024-03-01T10:00:00", "2024-03-01 10:00:00"),
             ("01/Mar/2024:10:00:00 +0000", None), ("-", None), ("", None), ("0000-00-00 00:00:00", None),
             ("n/a", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want string")
    got = df.select(F.date_format(parse_event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SS").alias("g"), "want").collect()
    for r in got:
        if r.want is None:
            assert r.g is None
        else:
            assert r.g.startswith(r.want.split(".")[0]) and (("." not in r.want) or r.g.endswith("25"))


def test_message_text_skips_malformed(spark):
    # made-up relay payloads: valid, truncated, no text, null text, not an object, NULL
    rows = [(1, '{"id": 1, "text": "Olá \\"mundo\\""}'), (2, '{"id": 2, "text": "cut'), (3, '{"id": 3}'),
            (4, '{"id": 4, "text": null}'), (5, '["text"]'), (6, None), (7, '{"text": "ok", "user": {"h": 1}}')]
    df = spark.createDataFrame(rows, "msg_id bigint, payload string")
    got = {r.msg_id: r.text for r in S.message_text(df).collect()}
    assert got == {1: 'Olá "mundo"', 7: "ok"}


LEXICON = [("bom", "pt", "good", None, False), ("não", "pt", "not", None, False),
           ("good", "en", None, 0.7, False), ("bad", "en", None, -0.7, False), ("not", "en", None, None, True)]
LEX_SCHEMA = "term string, lang string, gloss string, polarity double, negates boolean"


def test_translation_and_polarity(spark):
    # made-up messages; number 2 was delivered twice
    texts = [(1, "Muito BOM!"), (2, "não bom"), (2, "não bom"), (3, "bad, bad e bom"), (4, ""), (5, "123 !!")]
    df = spark.createDataFrame(texts, "msg_id bigint, text string")
    lex = spark.createDataFrame(LEXICON, LEX_SCHEMA)
    english = S.translate_terms(df, lex)
    assert sorted(tuple(r) for r in english.collect()) == [
        (1, "muito good"), (2, "not good"), (2, "not good"), (3, "bad bad e good"), (4, ""), (5, "")]
    assert sorted(tuple(r) for r in S.score_messages(english, lex).collect()) == [
        (1, 0.7, "positivo"), (2, -0.35, "negativo"), (2, -0.35, "negativo"),
        (3, round((-0.7 - 0.7 + 0.7) / 3, 6), "negativo"), (4, 0.0, "neutro"), (5, 0.0, "neutro")]


def _letters(n):
    return "".join(chr(ord("a") + int(d)) for d in f"{n:05d}")


def large_lexicon(spark):
    """5,000 made-up terms; every second one is good, the others are bad."""
    terms = [("x" + _letters(n), "pt", "y" + _letters(n), None, False) for n in range(5_000)]
    scores = [("y" + _letters(n), "en", None, 0.5 if n % 2 == 0 else -0.5, False) for n in range(5_000)]
    return spark.createDataFrame(terms + scores, LEX_SCHEMA)


def test_large_lexicon(spark):
    df = spark.createDataFrame([(n, "x" + _letters(n)) for n in range(5_000)], "msg_id bigint, text string")
    lex = large_lexicon(spark)
    labels = S.score_messages(S.translate_terms(df, lex), lex).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in labels} == {"positivo": 2_500, "negativo": 2_500}


def test_staff_consolidation_multiplies_and_fills(spark):
    people = spark.createDataFrame([(1, " Ana", 30), (2, None, None), (3, "Rui", 41)], "emp_id bigint, name string, age bigint")
    sal = spark.createDataFrame([(1, 100), (1, 200), (2, None), (9, 50)], "e_id bigint, salary bigint")
    tit = spark.createDataFrame([(1, "Dev"), (2, None), (3, "Ops")], "id bigint, title string")
    cons = staff.consolidate_staff(people, sal, tit)
    assert sorted((r.e_id, r.salary) for r in cons.collect()) == [(1, 100), (1, 200), (2, None)]
    filled = {(r.e_id, r.salary) for r in staff.salary_mean_fill(cons, sal).collect()}
    assert (2, 116) in filled
    labels = {r.e_id: r.name_age for r in staff.name_age_labels(cons).collect()}
    assert labels == {1: " Ana_30", 2: ""}
    assert staff.complete_rows(cons).count() == 2


def test_deduplicate_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", None, "x"), (None, "b", None), ("c", "d", "e"), ("c", "d", None)],
                               "p string, q string, r string")
    assert deduplicate(df).count() == 4


def test_fill_mean_takes_the_source_mean(spark):
    df = spark.createDataFrame([(1, None), (2, 10)], "k int, v bigint")
    src = spark.createDataFrame([(3,), (4,), (None,)], "v bigint")
    assert {r.k: r.v for r in fill_mean(df, "v", source=src).collect()} == {1: 3, 2: 10}


def test_top_groups_breaks_ties_and_ranks_nulls_last(spark):
    df = spark.createDataFrame([("b", 1.0), ("b", 3.0), ("a", 1.0), ("a", 3.0), ("c", 5.0)], "k string, v double")
    out = rel.top_groups(df, ["k"], F.stddev_samp("v"), k=3, name="sd").collect()
    assert [r.k for r in out] == ["a", "b", "c"] and [r["rank"] for r in out] == [1, 2, 3] and out[2].sd is None


def test_text_round_trip(spark, tmp_path):
    from quarry.sources.files import write_text
    lines = ["a", "", "ç ü 😀", " lead"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    write_text(df, str(tmp_path / "out"))
    back = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert sorted(back) == sorted(lines)


def test_even_number_count_skips_non_numbers(spark):
    from quarry.operators.text import even_number_count
    df = spark.createDataFrame([("2 3 4 4 x 10",), ("-2 2.5  8",), (None,)], "value string")
    got = {r.number: r["count"] for r in even_number_count(df, "value").collect()}
    assert got == {2: 1, 4: 2, 10: 1, -2: 1, 8: 1}


def test_parse_pack_and_reduce(spark):
    df = spark.createDataFrame([("1", "a"), ("x", "b"), ("3", None)], "n string, s string")
    parsed = rel.parse_numbers(df, {"n": "int"})
    assert [r.n for r in parsed.collect()] == [1, None, 3]
    assert rel.reduce_column(parsed, "n", "sum").collect()[0][0] == 4
    packed = rel.pack_struct(parsed, ["n", "s"], "pair").groupBy("pair").count()
    assert packed.count() == 3


def test_union_keeps_and_intersection_drops_repeats(spark):
    shelf = spark.createDataFrame([("maps",), (None,), ("atlas",), ("maps",)], "title string")
    desk = spark.createDataFrame([("maps",), ("maps",), (None,), ("ledger",)], "title string")
    assert rel.union_all(shelf, desk).where("title = 'maps'").count() == 4
    assert {r.title for r in rel.intersection(shelf, desk).collect()} == {"maps", None}
    assert rel.intersection(shelf, desk).count() == 2


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_exact_quantiles_property(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    got = stats.exact_quantiles(df, ["x"], {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0}).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert got == []
        return
    r = got[0]
    assert (r.q1, r.median, r.q3, r.top) == tuple(brute_quantile(present, p) for p in (0.25, 0.5, 0.75, 1.0))


def test_fold_keeps_digraphs_and_folds_hooks(spark):
    df = spark.createDataFrame([("ǅ ǆ ɓ ư Ệ",)], "t string")
    assert df.select(fold_accents_expr(F.col("t"))).collect()[0][0] == "ǅ ǆ b u E"


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 5.0), (None, 1.0), ("c", None), ("d", 5.0)], "k string, v double")
    assert [r.k for r in rel.sort_by_key(df, ["k"]).collect()] == [None, "a", "b", "c", "d"]
    assert [r.k for r in rel.head(df, 2, [F.col("v").desc_nulls_last(), F.col("k")]).collect()] == ["a", "d"]
    top = rel.top_rows(df, F.col("v"), 3, [F.col("k").asc()]).collect()
    assert [(r["rank"], r.k) for r in top] == [(1, "a"), (2, "d"), (3, "b")]
    low = rel.bottom_groups(df, ["k"], F.sum("v"), k=2, name="total").collect()
    assert [(r["rank"], r.k) for r in low] == [(1, None), (2, "b")]


def test_composite_key_join(spark):
    actual = spark.createDataFrame([(1, 10, 4.0), (1, 11, 3.0), (2, 10, 5.0), (1, 10, 4.0)],
                                   "user_id int, item_id int, rating double")
    predicted = spark.createDataFrame([(1, 10, 3.5), (2, 10, 4.5), (3, 10, 1.0)], "user_id int, item_id int, p double")
    joined = rel.join_on_keys(actual, predicted, ["user_id", "item_id"])
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 10, 4.0, 3.5), (1, 10, 4.0, 3.5), (2, 10, 5.0, 4.5)]


def test_label_index_and_hash_split(spark):
    from quarry.models.features import index_label, split_by_hash
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "label string")
    idx = {r.label: r.label_index for r in index_label(df, "label").collect()}
    assert idx == {"a": 0.0, "b": 1.0, "c": 2.0}
    ids = spark.range(0, 2000).withColumn("k", F.col("id") % 500)
    split = split_by_hash(ids, F.col("k"), 0.7)
    sides = split.groupBy("k").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert sides == 0
    share = split.where("split = 'train'").count() / 2000
    assert 0.6 < share < 0.8


def test_crosstab_with_many_categories(spark):
    """Each of 12,000 tickets has its own seat; one hall has a single ticket without a seat."""
    tickets = spark.range(12_000).select(F.lit("north").alias("hall"), F.col("id").alias("seat"))
    table = stats.crosstab(tickets.union(spark.sql("SELECT 'south', CAST(NULL AS BIGINT)")), "hall", "seat")
    by_hall = {r.hall: (r.cells, r.tickets) for r in table.groupBy("hall").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("rows").alias("tickets")).collect()}
    assert by_hall == {"north": (12_001, 12_000), "south": (12_001, 1)}
    assert stats.crosstab(tickets.limit(0), "hall", "seat").count() == 0


def test_statistics_list_every_column_without_values(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    assert [(r.column_name, r.n) for r in stats.describe(df.limit(0), ["a", "b"]).collect()] == [("a", 0), ("b", 0)]
    assert [(r.column_name, r.n, r.median) for r in stats.summarize(df, ["a", "b"]).collect()] == [("a", 0, None), ("b", 1, 1.0)]
    bins = stats.histogram(df, ["a", "b"], 3).collect()
    assert [(r.column_name, r.bin, r.rows) for r in bins] == [("a", 1, 0), ("a", 2, 0), ("a", 3, 0), ("b", 1, 1), ("b", 2, 0), ("b", 3, 0)]


def test_message_text_accepts_only_string_texts(spark):
    """Payloads made up for the test; only the first two are whole objects with a string text."""
    payloads = ['{"text": "ol\\u00e1"}', ' {"id": 1, "text": ""} ', '{"text": 5}', '{"text": true}', '{"text": ["a"]}', '{"text": {"a": 1}}',
                '{"text": null}', "{'text': 'a'}", '{"text": "a"} xx', '{"text": "a"}{"text": "b"}', '{"text": "a"}, {"text": "b"}',
                '{"text": "a"}]', '[{"text": "a"}]', '"text"', "", None]
    df = spark.createDataFrame(list(enumerate(payloads)), "msg_id int, payload string")
    assert [(r.msg_id, r.text) for r in S.message_text(df).orderBy("msg_id").collect()] == [(0, "olá"), (1, "")]


def test_uniform_columns_statistics(spark):
    from quarry.sources.files import random_table
    df = random_table(spark, 200_000, seeds=(10, 27))
    r = stats.covariance_stats(df, "uniform_10", "uniform_27").collect()[0]
    assert abs(r.var_uniform_10 - 1 / 12) < 0.002 and abs(r.cov_uniform_10_uniform_27) < 0.002
    assert abs(df.agg(F.avg("uniform_10")).collect()[0][0] - 0.5) < 0.005
    assert math.isclose(stats.correlation(df, "uniform_10", "uniform_10").collect()[0].corr, 1.0)


def test_scaled_series_correlates_perfectly(spark):
    df = spark.createDataFrame([(i, float(v), float(v) * 0.25) for i, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6, 5, 3])],
                               "k int, x double, y double")
    assert math.isclose(stats.correlation(df, "x", "y").collect()[0].corr, 1.0)


def test_fields_of_json_of_unknown_shape(spark):
    from quarry.operators.json import json_fields
    payloads = [' {"a": 1, "b": {"c": [{"d": 1}], " e": null}} ', '{"b": {"c": "x"}, "a": 1e400}', '{"a": true}', '{"a": true}',
                '{"x.y": "s", "x": {"y": "t"}}', '{"n": ' + "9" * 5000 + "}", "{}",
                None, "", "[1]", "1", '{"a": 1} {"a": 1}', '{"a": NaN}', '{"a": ', "{'a': 1}", '{"a": "\n"}', '{"a":' * 200_000]
    found = json_fields(spark.createDataFrame([(p, 1) for p in payloads], "payload string, n int"), "payload").collect()
    assert {(r.path, r.json_type): r["rows"] for r in found} == {
        ("a", "number"): 2, ("a", "boolean"): 2, ("b", "object"): 2, ("b.c", "array"): 1, ("b.c", "string"): 1, ("b. e", "null"): 1,
        ("x.y", "string"): 1, ("x", "object"): 1, ("n", "number"): 1}
    assert json_fields(spark.createDataFrame([], "payload string"), "payload").count() == 0


def test_neighbour_words_stay_on_their_line(spark, tmp_path):
    from quarry.plans.documents import neighbour_word_counts
    from quarry.sources.files import write_text
    texts = ["a a a\nb", "a  b\r c\n\n  ", "", "lone", "b a " * 3]
    write_text(spark.createDataFrame([(t,) for t in texts], "value string"), str(tmp_path / "texts"))
    found = {(r.pair.first, r.pair.second): r["count"] for r in neighbour_word_counts(spark, str(tmp_path / "texts")).collect()}
    assert found == {("a", "a"): 2, ("a", "b"): 3, ("b", "c"): 1, ("b", "a"): 3}


def test_common_members_over_many_blocks(spark):
    from itertools import combinations

    from quarry.operators.overlap import common_members

    sets = {g: {m for m in range(40) if (m * 7 + g * g) % 5 < 2} for g in range(-3, 12)}
    rows = spark.createDataFrame([(m, g) for g, ms in sets.items() for m in ms], "m int, g int")
    found = common_members(rows, "m", "g", members_per_block=7, groups_per_block=4).collect()
    wanted = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b]}
    assert {tuple(sorted((r.left_id, r.right_id))): r.common for r in found} == wanted and len(found) == len(wanted)
    assert common_members(rows.limit(0), "m", "g").count() == 0


def test_common_members_of_the_nearest_groups_only(spark):
    from quarry.operators.overlap import common_members

    sets = {g: {m for m in range(60) if (m * 7 + g * g) % 11 < 3 + g % 4} for g in range(-20, 40)}
    rows = spark.createDataFrame([(m, g) for g, ms in sets.items() for m in ms], "m int, g int")

    def nearest(g, pairs):
        others = [(-n / (len(sets[g]) + len(sets[h]) - n), -n, h) for h in sets if h != g and (n := pairs.get((min(g, h), max(g, h)), 0)) >= 2]
        return sorted(others)[:3]

    every = {(a, b): len(sets[a] & sets[b]) for a in sets for b in sets if a < b}
    for blocks in ({}, {"groups_per_block": 13}):
        found = common_members(rows, "m", "g", min_common=2, nearest=3, **blocks).collect()
        pairs = {(r.left_id, r.right_id): r.common for r in found}
        assert len(pairs) == len(found) and pairs.items() <= every.items()
        assert all(nearest(g, pairs) == nearest(g, every) for g in sets)
        assert len(found) <= 3 * len(sets) * (5 if blocks else 1)


def test_shared_members_are_counted_in_bounded_steps(monkeypatch):
    import numpy as np

    from quarry.operators import overlap

    monkeypatch.setattr(overlap, "CELLS", 24)
    held = np.random.default_rng(3).random((9, 17)) < 0.6
    left_set, left_member = np.nonzero(held)
    right_member, right_set = np.nonzero(held.T)
    strips = list(overlap._shared((left_member, left_set), (right_member, right_set), (9, 9)))
    assert len(strips) == 5 and [first for first, _ in strips] == [0, 2, 4, 6, 8]
    assert (np.concatenate([table for _, table in strips]) == held.astype(int) @ held.T.astype(int)).all()


def test_keywords_from_common_and_rare_words(spark, tmp_path):
    from collections import Counter
    from math import log

    from quarry.plans.documents import document_keywords

    # made-up texts: few words that many of them have, and one that no other has
    texts = {d: f"all w{'abcdefg'[d % 7]} W{'abcdefg'[d % 7]}, w{'hijkl'[d % 5]} r{'abcdefghij'[d % 10]}{'abcdefghij'[d // 10 % 10]}{'abcdefghijkl'[d // 100]}"
             for d in range(1200)}
    spark.createDataFrame([(d, "en", t) for d, t in texts.items()], "doc_id bigint, lang string, text string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    words = {d: Counter(t.lower().replace(",", "").split()) for d, t in texts.items()}
    having = Counter(w for c in words.values() for w in c)
    assert min(having.values()) == 1 and len(having) > 1200
    wanted = [(d, i + 1, w, c[w], s) for d, c in words.items()
              for i, (s, w) in enumerate(sorted(((-round(n * log(1200 / having[w]), 6), w) for w, n in c.items() if having[w] < 1200)))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = document_keywords(spark, str(tmp_path))
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert [(r.doc_id, r["rank"], r.word, r["count"], -r.score) for r in found.orderBy("doc_id", "rank").collect()] == wanted
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
