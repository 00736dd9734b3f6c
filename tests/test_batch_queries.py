"""Batch queries compared with their SQL statements over the same tables."""

import pytest

from quarry.plans import documents, feed, flowers, logs, passengers, ratings, shoppers, staff
from tests.conftest import check_against_sql

QUERIES = [
    (shoppers, "shopper_profile", False), (shoppers, "shopper_describe", False),
    (shoppers, "shopper_box_stats", False), (shoppers, "shopper_histograms", False),
    (shoppers, "shopper_distribution_by_genre", False), (shoppers, "shopper_correlations", False),
    (shoppers, "shopper_correlation_by_genre", False),
    (passengers, "passenger_describe", False), (passengers, "passenger_survival_by_sex", False),
    (passengers, "passenger_embarked_counts", False), (passengers, "passenger_cleaned", False),
    (passengers, "largest_families", True), (passengers, "passenger_age_fare_correlation", False),
    (passengers, "mean_fare_by_class", False),
    (flowers, "flower_label_index", False), (flowers, "flower_min_max_scaling", False),
    (staff, "title_dedup", False), (staff, "staff_reconciliation", False),
    (logs, "log_static_summary", False), (logs, "log_distinct_hosts", True), (logs, "top_hosts_by_bytes", True),
    (logs, "access_log_report", False), (logs, "log_visits", False),
    (documents, "word_count", False), (documents, "prefixed_word_counts", False),
    (documents, "line_lengths", False), (documents, "write_text_lines", False),
    (documents, "common_words_by_language", False), (documents, "document_keywords", False),
    (ratings, "rating_split", False), (ratings, "film_neighbours", False),
    (feed, "message_text", False), (feed, "feed_payload_fields", False), (feed, "track_messages", False), (feed, "fold_accents", False),
    (feed, "translate_terms", False), (feed, "message_sentiment", False),
]


@pytest.mark.parametrize("module,name,ordered", QUERIES, ids=[q[1] for q in QUERIES])
def test_query_matches_sql(spark, sf_mid, module, name, ordered):
    sql = getattr(module, name.upper() + "_SQL")
    check_against_sql(getattr(module, name)(spark, sf_mid), sf_mid, sql, ordered)
