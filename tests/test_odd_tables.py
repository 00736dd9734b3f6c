"""Every analysis that has a SQL statement, over the small tables with NULLs, repeated rows
and repeated keys."""

import os

import pytest

from quarry.plans import documents, feed, flowers, logs, passengers, patients, ratings, shoppers, staff, stocks
from quarry.sources.files import write_text
from tests.conftest import check_against_sql, data_root

MODULES = [stocks, patients, shoppers, passengers, flowers, ratings, staff, logs, feed, documents]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.endswith("_VIEW_SQL") and callable(getattr(m, name[:-4].lower(), None))]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, tmp_path, module, name):
    source = odd_dir
    if name == "neighbour_word_counts":  # reads text files
        source = str(tmp_path / "texts")
        write_text(documents.load_documents(spark, odd_dir).where("text IS NOT NULL"), source, "text")
    check_against_sql(getattr(module, name)(spark, source), odd_dir, getattr(module, name.upper() + "_SQL"))
