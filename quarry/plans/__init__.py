"""End-to-end analyses. Each public query is a function of ``(spark, data_dir, ...)`` that
reads the named tables of ``data_dir`` and returns a DataFrame; optional keyword arguments
carry the analysis parameters."""
