"""Stroke study: cohort questions, profiles and two risk trees over the ``patients`` table.

Repeated rows count each time they occur (the export is taken as written). Splits are by a
hash of the patient id, so a patient never lands on both sides and the split does not move
when the cluster or file layout changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_split, unit_hash
from quarry.models import classify
from quarry.models.risk import fit_risk, risk_of
from quarry.models.features import assemble_features, category_indexes, index_categories
from quarry.operators import relational as rel
from quarry.operators import stats
from quarry.session import scratch_path
from quarry.sources.tables import read_table

NUMERIC = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "stroke"]
RISK_FACTORS = ["age", "bmi", "hypertension", "heart_disease", "avg_glucose_level"]
CATEGORIES = ["gender", "smoking_status", "work_type"]
FREQUENT_ITEM_COLUMNS = ["gender", "work_type", "smoking_status", "residence_type", "ever_married", "hypertension"]


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def patient_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's position, name and Spark SQL type."""
    return (stats.table_profile(load_patients(spark, data_dir))
            .select(F.col("position").cast("int"), "column_name", "data_type", "rows",
                    F.col("columns").cast("int")))


PATIENT_TABLE_SHAPE_SQL = """
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(c.data_type) END AS data_type,
       (SELECT count(*) FROM patients) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'patients') AS INTEGER) AS columns
FROM information_schema.columns c WHERE c.table_name = 'patients'
"""


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max per numeric column."""
    return stats.summarize(load_patients(spark, data_dir), NUMERIC)


def _quartile_sql(table: str, cols: list[str], keys: list[str] | None = None) -> str:
    """SQL for exact quartiles: the r-th smallest value, r = ceil(p * n)."""
    keys = keys or []
    kcols = "".join(f"{k}, " for k in keys)
    unions = " UNION ALL ".join(
        f"SELECT {kcols}'{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table} WHERE {c} IS NOT NULL"
        for c in cols)
    part = ", ".join([*keys, "column_name"])
    return f"""
    long AS ({unions}),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY value) AS rn,
                      count(*) OVER (PARTITION BY {part}) AS n FROM long),
    quart AS (SELECT {part},
                     min(value) FILTER (WHERE rn = greatest(ceil(0.25 * n), 1)) AS q1,
                     min(value) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS median,
                     min(value) FILTER (WHERE rn = greatest(ceil(0.75 * n), 1)) AS q3
              FROM ranked GROUP BY {part})"""


PATIENT_SUMMARY_SQL = f"""
WITH {_quartile_sql('patients', NUMERIC)},
desc_ AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM patients" for c in NUMERIC)})
SELECT d.column_name, d.n, d.mean, d.stddev, d.min, q.q1, q.median, q.q3, d.max
FROM desc_ d LEFT JOIN quart q USING (column_name)
"""


def stroke_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stroke value."""
    return rel.count_by(load_patients(spark, data_dir), ["stroke"], name="patients")


STROKE_CLASS_COUNTS_SQL = "SELECT stroke, count(*) AS patients FROM patients GROUP BY stroke"


def stroke_by_work_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stroke patients per work type, least frequent first, ties by work type."""
    return rel.ranked_counts(load_patients(spark, data_dir), ["work_type"], ascending=True,
                             name="patients", where=F.col("stroke") == 1)


STROKE_BY_WORK_TYPE_SQL = """
SELECT work_type, count(*) AS patients FROM patients WHERE stroke = 1
GROUP BY work_type ORDER BY patients ASC, work_type ASC NULLS FIRST
"""


def patients_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per gender, most frequent first, ties by gender."""
    return rel.ranked_counts(load_patients(spark, data_dir), ["gender"], ascending=False, name="patients")


PATIENTS_BY_GENDER_SQL = """
SELECT gender, count(*) AS patients FROM patients GROUP BY gender
ORDER BY patients DESC, gender ASC NULLS FIRST
"""


def stroke_by_hypertension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stroke patients with and without hypertension, most frequent first."""
    return rel.ranked_counts(load_patients(spark, data_dir), ["hypertension"], ascending=False,
                             name="patients", where=F.col("stroke") == 1)


STROKE_BY_HYPERTENSION_SQL = """
SELECT hypertension, count(*) AS patients FROM patients WHERE stroke = 1
GROUP BY hypertension ORDER BY patients DESC, hypertension ASC NULLS FIRST
"""


def stroke_top_ages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k ages most frequent among stroke patients, ties by age."""
    p = load_patients(spark, data_dir).where((F.col("stroke") == 1) & F.col("age").isNotNull())
    counts = p.groupBy("age").agg(F.count(F.lit(1)).alias("patients"))
    return rel.with_rank(counts, [F.col("patients").desc(), F.col("age").asc()], k).select("rank", "age", "patients")


STROKE_TOP_AGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY patients DESC, age) AS INTEGER) AS rank, age, patients
FROM (SELECT age, count(*) AS patients FROM patients WHERE stroke = 1 AND age IS NOT NULL GROUP BY age)
ORDER BY rank LIMIT 5
"""


def stroke_over_age_count(spark: SparkSession, data_dir: str, min_age: float = 50.0) -> DataFrame:
    """Stroke patients strictly older than ``min_age``."""
    p = load_patients(spark, data_dir)
    return (rel.count_rows(p, (F.col("stroke") == 1) & (F.col("age") > F.lit(float(min_age))), "patients")
            .select(F.lit(float(min_age)).alias("min_age"), "patients"))


STROKE_OVER_AGE_COUNT_SQL = """
SELECT CAST(50 AS DOUBLE) AS min_age, count(*) AS patients FROM patients WHERE stroke = 1 AND age > 50
"""


def means_by_stroke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean glucose and mean BMI for each stroke value."""
    return rel.mean_by(load_patients(spark, data_dir), ["stroke"],
                       {"mean_glucose": "avg_glucose_level", "mean_bmi": "bmi"})


MEANS_BY_STROKE_SQL = """
SELECT stroke, avg(avg_glucose_level) AS mean_glucose, avg(bmi) AS mean_bmi FROM patients GROUP BY stroke
"""


def patient_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each categorical value: most frequent 0, ties by value."""
    return category_indexes(load_patients(spark, data_dir), ["gender", "smoking_status", "work_type"])


PATIENT_CATEGORY_INDEXES_SQL = """
WITH long AS (
  SELECT 'gender' AS column_name, gender AS value FROM patients
  UNION ALL SELECT 'smoking_status', smoking_status FROM patients
  UNION ALL SELECT 'work_type', work_type FROM patients),
counts AS (SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS DOUBLE) AS value_index
FROM counts
"""


def patient_split(spark: SparkSession, data_dir: str, train_share: float = 0.75) -> DataFrame:
    """'train' or 'test' per row, by the MD5 of the id's decimal text."""
    p = load_patients(spark, data_dir)
    return p.select("id", hash_split(F.col("id"), train_share).alias("split"))


PATIENT_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.75
                THEN 'train' ELSE 'test' END AS split
FROM patients
"""


def _usable(p: DataFrame, cols: list[str]) -> DataFrame:
    return p.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))


def _tree_report(prepared: DataFrame, features: list[str], train_share: float):
    """Split, fit on train only, score test only; returns (model, one-row metrics frame)."""
    data = assemble_features(prepared, features).withColumn("split", hash_split(F.col("id"), train_share))
    train = data.where(F.col("split") == "train").withColumn("label", F.col("stroke").cast("double")).persist()
    try:
        model = classify.decision_tree(train, "features", "label")
    finally:
        train.unpersist()
    test = data.where(F.col("split") == "test").withColumn("label", F.col("stroke").cast("double"))
    metrics = classify.classification_metrics(model.transform(test), "label", "prediction")
    train_rows = data.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    return model, metrics.select(train_rows.alias("train_rows"), F.col("rows").alias("test_rows"),
                                 "accuracy", "weighted_precision")


def stroke_tree_numeric(spark: SparkSession, data_dir: str, train_share: float = 0.75) -> DataFrame:
    """Decision tree on five numeric risk factors; held-out accuracy and weighted precision."""
    p = _usable(load_patients(spark, data_dir), RISK_FACTORS + ["stroke"])
    return _tree_report(p, RISK_FACTORS, train_share)[1]


MIXED_FEATURES = RISK_FACTORS + ["gender_index", "smoking_status_index"]
MIXED_NAMES = RISK_FACTORS + ["gender", "smoking_status"]


def _mixed_model(spark: SparkSession, data_dir: str, train_share: float):
    p = load_patients(spark, data_dir)
    # indexes are fitted over all rows, before assembly, so the tree sees nominal features
    indexed = index_categories(p, ["gender", "smoking_status"])
    return _tree_report(_usable(indexed, MIXED_FEATURES + ["stroke"]), MIXED_FEATURES, train_share)


def stroke_tree_mixed(spark: SparkSession, data_dir: str, train_share: float = 0.75) -> DataFrame:
    """The stroke tree with gender and smoking status added as indexed categories."""
    return _mixed_model(spark, data_dir, train_share)[1]


def _explain(spark: SparkSession, model) -> DataFrame:
    rows = classify.tree_explanation(model, MIXED_NAMES)
    return spark.createDataFrame(rows, "position int, feature string, importance double, depth int, nodes int")


def stroke_tree_explain(spark: SparkSession, data_dir: str, train_share: float = 0.75) -> DataFrame:
    """Importance of each feature of the mixed tree, with its depth and node count."""
    return _explain(spark, _mixed_model(spark, data_dir, train_share)[0])


def stroke_rule(p: DataFrame) -> DataFrame:
    """A fixed risk rule: older with high glucose, or middle-aged with hypertension."""
    rule = ((F.col("age") > 60) & (F.col("avg_glucose_level") > 140)) | ((F.col("age") > 45) & (F.col("hypertension") == 1))
    return p.withColumn("prediction", F.when(F.coalesce(rule, F.lit(False)), 1.0).otherwise(0.0))


def rule_based_stroke_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision and error rate of the fixed rule over all labelled rows."""
    p = load_patients(spark, data_dir).where(F.col("stroke").isNotNull())
    scored = stroke_rule(p).withColumn("label", F.col("stroke").cast("double"))
    return classify.classification_metrics(scored, "label", "prediction").select(
        "rows", "accuracy", "weighted_precision", "error_rate")


RULE_BASED_STROKE_METRICS_SQL = """
WITH s AS (
  SELECT CAST(stroke AS DOUBLE) AS label,
         CASE WHEN coalesce((age > 60 AND avg_glucose_level > 140) OR (age > 45 AND hypertension = 1), false)
              THEN 1.0 ELSE 0.0 END AS prediction
  FROM patients WHERE stroke IS NOT NULL),
classes AS (SELECT label AS c FROM s UNION SELECT prediction FROM s),
per AS (SELECT c, (SELECT count(*) FROM s WHERE label = c) AS actual,
               (SELECT count(*) FROM s WHERE prediction = c) AS pred,
               (SELECT count(*) FROM s WHERE label = c AND prediction = c) AS tp FROM classes)
SELECT CAST(sum(actual) AS BIGINT) AS rows, sum(tp) / sum(actual) AS accuracy,
       sum(CASE WHEN pred > 0 THEN actual / (SELECT count(*) FROM s) * tp / pred ELSE 0 END) AS weighted_precision,
       1 - sum(tp) / sum(actual) AS error_rate
FROM per
"""


def patient_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for every (work type, smoking status) pair, NULL a value, absent pairs 0."""
    return stats.crosstab(load_patients(spark, data_dir), "work_type", "smoking_status")


PATIENT_CROSSTAB_SQL = """
WITH w AS (SELECT DISTINCT work_type FROM patients), s AS (SELECT DISTINCT smoking_status FROM patients)
SELECT w.work_type, s.smoking_status,
       (SELECT count(*) FROM patients p WHERE p.work_type IS NOT DISTINCT FROM w.work_type
          AND p.smoking_status IS NOT DISTINCT FROM s.smoking_status) AS rows
FROM w, s
"""


def patient_frequent_items(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """Values found in more than ``support`` of rows, per column, with exact counts."""
    return stats.frequent_items(load_patients(spark, data_dir), FREQUENT_ITEM_COLUMNS, support)


PATIENT_FREQUENT_ITEMS_SQL = """
WITH long AS (
  SELECT 'gender' AS column_name, gender AS value FROM patients
  UNION ALL SELECT 'work_type', work_type FROM patients
  UNION ALL SELECT 'smoking_status', smoking_status FROM patients
  UNION ALL SELECT 'residence_type', residence_type FROM patients
  UNION ALL SELECT 'ever_married', ever_married FROM patients
  UNION ALL SELECT 'hypertension', CAST(hypertension AS VARCHAR) FROM patients)
SELECT column_name, value, count(*) AS rows FROM long WHERE value IS NOT NULL
GROUP BY ALL HAVING count(*) > 0.4 * (SELECT count(*) FROM patients)
"""


def patient_frequent_combinations(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """(gender, smoking status) pairs found in more than ``support`` of rows."""
    return stats.frequent_combinations(load_patients(spark, data_dir), ["gender", "smoking_status"], support)


PATIENT_FREQUENT_COMBINATIONS_SQL = """
SELECT gender, smoking_status, count(*) AS rows FROM patients
WHERE gender IS NOT NULL AND smoking_status IS NOT NULL
GROUP BY ALL HAVING count(*) > 0.4 * (SELECT count(*) FROM patients)
"""


def stroke_risk_scores(spark: SparkSession, data_dir: str, folds: int = 5, model_dir: str | None = None) -> DataFrame:
    """A stroke probability for every patient, from a model that was fitted on other patients only.

    Patients are divided into ``folds`` by a hash of their id, and each fold is scored by a model of the
    rest. A further model of all patients is saved for new ones in ``model_dir``, which must not
    exist yet (by default a fresh folder below the checkpoint root). Repeated rows of an id count once.
    """
    numbers = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi"]
    texts = ["gender", "ever_married", "work_type", "residence_type", "smoking_status"]
    patients = load_patients(spark, data_dir).dropDuplicates(["id"]).withColumn(
        "fold", F.floor(unit_hash(F.col("id")) * folds)).persist()
    try:
        models = [fit_risk(patients.where(F.col("fold") != i), "stroke", numbers, texts) for i in range(folds)]
        everyone = fit_risk(patients, "stroke", numbers, texts)
    finally:
        patients.unpersist()
    if everyone is not None:
        everyone.save(model_dir or scratch_path(spark, "stroke-risk-model"))
    scored = [risk_of(model, patients.where(F.col("fold") == i), numbers).select("id", "stroke", "risk")
              for i, model in enumerate(models)]
    return reduce(DataFrame.union, scored)


def stroke_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study in one run: each answer as JSON text, one row per question."""
    mixed_model, mixed_metrics = _mixed_model(spark, data_dir, 0.75)
    answers = [
        ("table shape", patient_table_shape(spark, data_dir)),
        ("summary", patient_summary(spark, data_dir)),
        ("stroke classes", stroke_class_counts(spark, data_dir)),
        ("stroke by work type", stroke_by_work_type(spark, data_dir)),
        ("patients by gender", patients_by_gender(spark, data_dir)),
        ("stroke by hypertension", stroke_by_hypertension(spark, data_dir)),
        ("stroke top ages", stroke_top_ages(spark, data_dir)),
        ("stroke over 50", stroke_over_age_count(spark, data_dir)),
        ("means by stroke", means_by_stroke(spark, data_dir)),
        ("numeric tree", stroke_tree_numeric(spark, data_dir)),
        ("mixed tree", mixed_metrics),
        ("mixed tree explained", _explain(spark, mixed_model)),
    ]
    frames = [df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("answer"))
              .select(F.lit(i + 1).alias("question"), F.lit(topic).alias("topic"), "answer")
              for i, (topic, df) in enumerate(answers)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
