"""The batch analyses by name, for running them as jobs (see ``python -m quarry``)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quarry.plans import documents, embeddings, feed, flowers, logs, passengers, patients, ratings, shoppers
from quarry.plans import staff, stocks

_MODULES = [stocks, patients, shoppers, passengers, flowers, ratings, staff, logs, feed, documents, embeddings]
_HELPERS = {"load_quotes", "load_patients", "load_shoppers", "load_passengers", "load_flowers", "load_logs",
            "load_messages", "load_lexicon", "load_documents", "split_ratings", "pair_key", "with_family_size",
            "stroke_rule", "document_lines", "read_salaries", "read_titles", "consolidate_staff", "complete_rows",
            "salary_mean_fill", "name_age_labels", "salary_in_dollars", "mean_salary_by_title"}


def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "data_dir"]


def available() -> dict[str, Callable[..., DataFrame]]:
    """Every public analysis of the form ``(spark, data_dir, **params) -> DataFrame``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", None) == module.__name__ and _is_job(fn)):
                jobs[name] = fn
    return jobs
