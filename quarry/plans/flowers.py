"""Flower measurements: class indexes, scaling, and three held-out classifiers.

Rows are split by the MD5 of ``flower_id`` (70/30), so the split is reproducible on any
cluster. Models are fitted on train rows only and scored on test rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import hash_split
from quarry.models import classify
from quarry.models.features import assemble_features, category_indexes, scale_min_max
from quarry.operators.relational import count_by
from quarry.operators.stats import describe
from quarry.sources.files import scan_csv_positional
from quarry.sources.tables import read_table

FEATURES = ["sep_len", "sep_wid", "pet_len", "pet_wid"]


def load_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers")


def flower_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and indexes: most frequent class 0, ties alphabetical."""
    idx = category_indexes(load_flowers(spark, data_dir), ["label"])
    return idx.select(F.col("value").alias("label"), "rows", F.col("value_index").alias("label_index"))


FLOWER_LABEL_INDEX_SQL = """
SELECT label, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index
FROM flowers WHERE label IS NOT NULL GROUP BY label
"""


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))


def flower_min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement rescaled to [0, 1] by its min and max over complete rows."""
    rows = _complete(load_flowers(spark, data_dir), FEATURES)
    return scale_min_max(rows, FEATURES).select("flower_id", *FEATURES)


FLOWER_MIN_MAX_SCALING_SQL = "WITH f AS (SELECT * FROM flowers WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in FEATURES) + ") SELECT flower_id, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 "
    f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}" for c in FEATURES) + " FROM f"


def _labelled(spark: SparkSession, data_dir: str, train_share: float) -> DataFrame:
    """Complete rows with the class index (fitted over all rows) and the hash split."""
    flowers = load_flowers(spark, data_dir)
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc",
                            handleInvalid="skip").fit(flowers)
    usable = _complete(flowers, FEATURES + ["label"])
    return (indexer.transform(usable).withColumn("split", hash_split(F.col("flower_id"), train_share)))


def _held_out_accuracy(data: DataFrame, fit) -> DataFrame:
    assembled = assemble_features(data, FEATURES)
    train = assembled.where(F.col("split") == "train").persist()
    try:
        model = fit(train)
    finally:
        train.unpersist()
    test = assembled.where(F.col("split") == "test")
    metrics = classify.classification_metrics(model.transform(test), "label_index", "prediction")
    train_rows = data.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    return metrics.select(train_rows.alias("train_rows"), F.col("rows").alias("test_rows"), "accuracy")


def flower_tree_classifier(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Gini tree (depth 5, 32 bins); train/test sizes and held-out accuracy."""
    return _held_out_accuracy(_labelled(spark, data_dir, train_share),
                              lambda t: classify.decision_tree(t, "features", "label_index"))


def flower_forest_classifier(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Ten-tree random forest; train/test sizes and held-out accuracy."""
    return _held_out_accuracy(_labelled(spark, data_dir, train_share),
                              lambda t: classify.random_forest(t, "features", "label_index", trees=10))


def flower_svm_two_class(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                         iterations: int = 100) -> DataFrame:
    """Linear SVM between classes 0 and 1, min-max scaled with train-only bounds; test error."""
    data = _labelled(spark, data_dir, train_share).where(F.col("label_index").isin(0.0, 1.0))
    prep = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                            MinMaxScaler(inputCol="raw", outputCol="features")])
    train = data.where(F.col("split") == "train").persist()
    try:
        scaler = prep.fit(train)  # bounds from train rows only
        model = classify.linear_svm(scaler.transform(train), "features", "label_index", iterations)
    finally:
        train.unpersist()
    test = scaler.transform(data.where(F.col("split") == "test"))
    metrics = classify.classification_metrics(model.transform(test), "label_index", "prediction")
    train_rows = data.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    return metrics.select(train_rows.alias("train_rows"), F.col("rows").alias("test_rows"),
                          F.col("error_rate").alias("test_error"))


# Fields of a headerless measurement file, in order.
MEASUREMENT_SCHEMA = "flower_id bigint, sep_len double, sep_wid double, pet_len double, pet_wid double, label string"


def flower_classifier_report(spark: SparkSession, path: str, target: str, train_share: float = 0.7,
                             view: str = "flower_measurements") -> DataFrame:
    """The whole flower job over headerless comma-separated files: which classes two models confuse.

    A tree and a ten-tree forest learn the label from the four measurements of the same train rows. The
    result counts test rows per model, label and predicted label, as the texts of the file. Lines without
    a measurement or label are left out. SQL can query the loaded lines as ``view``; summary statistics of
    the measurements are saved in ``target``, which must not exist yet.
    """
    names = [part.split()[0] for part in MEASUREMENT_SCHEMA.split(", ")]
    lines = scan_csv_positional(spark, path, names, schema=MEASUREMENT_SCHEMA)
    lines.createOrReplaceTempView(view)
    describe(lines, FEATURES).write.parquet(target)
    usable = assemble_features(_complete(lines, FEATURES + ["label"]), FEATURES).withColumn("split", hash_split(F.col("flower_id"), train_share))
    train, test = (usable.where(F.col("split") == side) for side in ("train", "test"))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(train)
    indexed = indexer.transform(train).persist()
    try:
        models = {"tree": classify.decision_tree(indexed, "features", "label_index"),
                  "forest": classify.random_forest(indexed, "features", "label_index", trees=10)}
    finally:
        indexed.unpersist()
    labels = F.array(*map(F.lit, indexer.labels))
    scored = [model.transform(test).select(F.lit(name).alias("model"), "label", F.get(labels, F.col("prediction").cast("int")).alias("predicted"))
              for name, model in models.items()]
    return count_by(scored[0].union(scored[1]), ["model", "label", "predicted"], name="rows")
