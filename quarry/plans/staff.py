"""Staff files: consolidate the staff list with the salary and job-title files.

The salary and title files are JSON lines read with declared schemas; the staff list is any
DataFrame of ``(emp_id, name, age)`` rows (a table, or rows the caller builds). Keys are
named differently in each file (``emp_id``, ``e_id``, ``id``); joins are inner, so repeated
keys multiply and unmatched rows drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import deduplicate, drop_missing, fill_mean
from quarry.operators.relational import consolidate
from quarry.sources.files import scan_json_typed
from quarry.sources.tables import read_table

SALARY_SCHEMA = "e_id bigint, salary bigint"
TITLE_SCHEMA = "id bigint, title string"
CONSOLIDATED = ["e_id", "name", "age", "salary", "title"]


def read_salaries(spark: SparkSession, path: str) -> DataFrame:
    """The salary file: JSON lines of ``{"e_id", "salary"}``."""
    return scan_json_typed(spark, path, SALARY_SCHEMA)


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """The job-title file: JSON lines of ``{"id", "title"}``."""
    return scan_json_typed(spark, path, TITLE_SCHEMA)


def consolidate_staff(staff: DataFrame, salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner-join staff with salaries (e_id = emp_id) and titles (id = emp_id).

    Both joins are on the same key, so Spark shuffles each side once by employee id and
    joins them in one co-partitioned stage; skewed ids are split by AQE's skew-join handling.
    """
    return consolidate(staff, "emp_id", [(salaries, "e_id"), (titles, "id")],
                       [F.col("emp_id").alias("e_id"), "name", "age", "salary", "title"])


def complete_rows(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows with no NULL in any column."""
    return drop_missing(consolidated, CONSOLIDATED)


def salary_mean_fill(consolidated: DataFrame, salaries: DataFrame) -> DataFrame:
    """NULL salaries filled with floor(mean) of the salary file taken before any join."""
    return fill_mean(consolidated, "salary", source=salaries)


def name_age_labels(consolidated: DataFrame, sep: str = "_") -> DataFrame:
    """name + sep + age, skipping a NULL part with its separator (both NULL give '')."""
    return consolidated.select("e_id", "name", "age",
                               F.concat_ws(sep, F.col("name"), F.col("age").cast("string")).alias("name_age"))


def salary_in_dollars(consolidated: DataFrame, rate: float = 0.25) -> DataFrame:
    """salary x rate as a double, fractions kept; NULL stays NULL."""
    return consolidated.select("e_id", "salary",
                               (F.col("salary").cast("double") * F.lit(float(rate))).alias("salary_dollar"))


def mean_salary_by_title(consolidated: DataFrame) -> DataFrame:
    """Rows and mean salary per title as stored (NULL title its own group)."""
    return consolidated.groupBy("title").agg(F.count(F.lit(1)).alias("rows"), F.avg("salary").alias("mean_salary"))


def title_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, title) rows of the job-title table; NULLs compare equal."""
    return deduplicate(read_table(spark, data_dir, "job_titles").select("id", "title"))


TITLE_DEDUP_SQL = "SELECT DISTINCT id, title FROM job_titles"


def mean_age_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age per name of the staff list, computed as a built-in average and by hand from
    partial sums and counts (the two forms must agree). Names are compared exactly; NULL
    names form one group; NULL ages are skipped."""
    people = read_table(spark, data_dir, "staff")
    return people.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("age").alias("mean_age"),
        (F.sum("age") / F.count("age")).alias("mean_age_by_hand"))


MEAN_AGE_BY_NAME_SQL = """
SELECT name, count(*) AS rows, avg(age) AS mean_age, sum(age) / count(age) AS mean_age_by_hand
FROM staff GROUP BY name
"""


def staff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is missing, unknown or contradictory in the staff list, the salary file and the title file.

    One row per id found in any of the three (NULL ids name nobody and are left out). ``salaries`` and
    ``titles`` count different values; titles that differ only in case or outer spaces are the same, and
    blank ones are none. ``joined_rows`` is what the id contributes to the consolidated rows. An id is
    ``consistent`` if the list has it, with exactly one salary and one title.

    Rows are summed up per id and value first, so neither an id nor a value that fills a file with
    repeated rows gathers them in one task.
    """
    title = F.lower(F.trim("title"))
    sides = [read_table(spark, data_dir, "staff").select(F.col("emp_id").alias("id"), F.lit("staff").alias("side"),
                                                         F.lit(None).cast("string").alias("value")),
             read_table(spark, data_dir, "salaries").select(F.col("e_id").alias("id"), F.lit("salary").alias("side"),
                                                            F.col("salary").cast("string").alias("value")),
             read_table(spark, data_dir, "job_titles").select("id", F.lit("title").alias("side"),
                                                              F.when(title != "", title).alias("value"))]
    values = (sides[0].union(sides[1]).union(sides[2]).where(F.col("id").isNotNull())
              .groupBy("id", "side", "value").agg(F.count(F.lit(1)).alias("rows")))

    def rows(side: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("rows"))), F.lit(0))

    def different(side: str):
        return F.count(F.when(F.col("side") == side, F.col("value")))

    per_id = values.groupBy("id").agg(rows("staff").alias("staff_rows"), rows("salary").alias("salary_rows"),
                                      different("salary").alias("salaries"), rows("title").alias("title_rows"),
                                      different("title").alias("titles"))
    listed = F.col("staff_rows") > 0
    return per_id.select("id", listed.alias("in_staff"), "salary_rows", "salaries", "title_rows", "titles",
                         (F.col("staff_rows") * F.col("salary_rows") * F.col("title_rows")).alias("joined_rows"),
                         (listed & (F.col("salaries") == 1) & (F.col("titles") == 1)).alias("consistent"))


STAFF_RECONCILIATION_SQL = """
WITH ids AS (SELECT emp_id AS id FROM staff UNION SELECT e_id FROM salaries UNION SELECT id FROM job_titles),
s AS (SELECT e_id AS id, count(*) AS n, count(DISTINCT salary) AS v FROM salaries GROUP BY e_id),
t AS (SELECT id, count(*) AS n, count(DISTINCT nullif(lower(trim(title, ' ')), '')) AS v FROM job_titles GROUP BY id),
p AS (SELECT emp_id AS id, count(*) AS n FROM staff GROUP BY emp_id),
j AS (SELECT emp_id AS id, count(*) AS n FROM staff JOIN salaries ON e_id = emp_id JOIN job_titles t ON t.id = emp_id GROUP BY emp_id)
SELECT id, p.n IS NOT NULL AS in_staff, coalesce(s.n, 0) AS salary_rows, coalesce(s.v, 0) AS salaries,
       coalesce(t.n, 0) AS title_rows, coalesce(t.v, 0) AS titles, coalesce(j.n, 0) AS joined_rows,
       p.n IS NOT NULL AND coalesce(s.v, 0) = 1 AND coalesce(t.v, 0) = 1 AS consistent
FROM ids LEFT JOIN s USING (id) LEFT JOIN t USING (id) LEFT JOIN p USING (id) LEFT JOIN j USING (id)
WHERE id IS NOT NULL
"""
