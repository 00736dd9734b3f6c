"""quarry: table, text, log, feed and model analytics as Spark DataFrame jobs.

The package is a set of plain functions from DataFrames to DataFrames, grouped by kind:

* ``sources``   - readers and writers for text, CSV, JSON and Parquet, and table loading.
* ``functions`` - column expressions (hash splits, tokenisers, accent folding, guarded
  correlation) that stay inside Spark's code generation.
* ``operators`` - relational, cleaning, statistical and text operators.
* ``models``    - feature preparation, classifiers, clustering, metrics and recommendation
  built on ``pyspark.ml``.
* ``streaming`` - Structured Streaming sources, sinks and stateful jobs.
* ``plans``     - the end-to-end analyses (stocks, patients, shoppers, logs, feed, ...),
  each a function of ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
