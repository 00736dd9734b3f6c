import pytest

from quarry.plans import patients
from tests.conftest import check_against_sql

QUERIES = [
    ("patient_table_shape", patients.PATIENT_TABLE_SHAPE_SQL, False),
    ("patient_summary", patients.PATIENT_SUMMARY_SQL, False),
    ("stroke_class_counts", patients.STROKE_CLASS_COUNTS_SQL, False),
    ("stroke_by_work_type", patients.STROKE_BY_WORK_TYPE_SQL, True),
    ("patients_by_gender", patients.PATIENTS_BY_GENDER_SQL, True),
    ("stroke_by_hypertension", patients.STROKE_BY_HYPERTENSION_SQL, True),
    ("stroke_top_ages", patients.STROKE_TOP_AGES_SQL, True),
    ("stroke_over_age_count", patients.STROKE_OVER_AGE_COUNT_SQL, False),
    ("means_by_stroke", patients.MEANS_BY_STROKE_SQL, False),
    ("patient_category_indexes", patients.PATIENT_CATEGORY_INDEXES_SQL, False),
    ("patient_split", patients.PATIENT_SPLIT_SQL, False),
    ("rule_based_stroke_metrics", patients.RULE_BASED_STROKE_METRICS_SQL, False),
    ("patient_crosstab", patients.PATIENT_CROSSTAB_SQL, False),
    ("patient_frequent_items", patients.PATIENT_FREQUENT_ITEMS_SQL, False),
    ("patient_frequent_combinations", patients.PATIENT_FREQUENT_COMBINATIONS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", QUERIES, ids=[q[0] for q in QUERIES])
def test_patient_query_matches_sql(spark, sf_mid, name, sql, ordered):
    check_against_sql(getattr(patients, name)(spark, sf_mid), sf_mid, sql, ordered)


def test_trees_match_the_majority_class(spark, sf_mid):
    """Strokes are rare, so a useful tree is about as accurate as always answering "no stroke"."""
    usable = patients._usable(patients.load_patients(spark, sf_mid), patients.RISK_FACTORS + ["stroke"])
    held_out = usable.join(patients.patient_split(spark, sf_mid).distinct(), "id").where("split = 'test'")
    rows, strokes = held_out.selectExpr("count(*)", "sum(stroke)").first()
    for tree in (patients.stroke_tree_numeric, patients.stroke_tree_mixed):
        fit = tree(spark, sf_mid).collect()[0]
        assert fit.train_rows > fit.test_rows == rows
        assert 1 - strokes / rows - 0.01 <= fit.accuracy <= 1.0 and 0.0 <= fit.weighted_precision <= 1.0


def test_mixed_tree_and_explanation(spark, sf_mid):
    num = patients.stroke_tree_numeric(spark, sf_mid).collect()[0]
    mixed = patients.stroke_tree_mixed(spark, sf_mid).collect()[0]
    assert (mixed.train_rows, mixed.test_rows) == (num.train_rows, num.test_rows)
    rows = patients.stroke_tree_explain(spark, sf_mid).collect()
    assert [r.feature for r in rows] == patients.MIXED_NAMES
    total = sum(r.importance for r in rows)
    assert total == pytest.approx(1.0) or total == 0.0
    depth, nodes = rows[0].depth, rows[0].nodes
    assert 0 <= depth <= 5 and nodes % 2 == 1 and nodes <= 2 ** (depth + 1) - 1
