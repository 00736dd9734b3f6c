"""Feature preparation, classifiers, clustering, metrics and recommendation on pyspark.ml."""
