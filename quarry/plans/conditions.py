"""Readable names and monthly prevalence of condition codes, over ``conditions``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.baskets import _sql_prefix
from quarry.plans.tables import table_path
from quarry.sources.conditions import parsed_code, read_condition_table

_SPACES = r"[\s\x0B\x85\p{Z}]+"  # white space of any script, non-breaking spaces included

# DuckDB statements over the view conditions.
CONDITION_NAMES_SQL = _sql_prefix() + rf""",
named AS (
  SELECT CAST(sc AS BIGINT) AS code, nullif(trim(regexp_replace(description, '{_SPACES}', ' ', 'g')), '') AS name
  FROM cls WHERE reason IS NULL),
spelt AS (SELECT code, name, lower(name) AS low, count(*) AS n FROM named WHERE name IS NOT NULL GROUP BY ALL),
best AS (SELECT code, low, sum(n) AS total, first(name ORDER BY n DESC, name) AS name FROM spelt GROUP BY code, low)
SELECT code, first(best.name ORDER BY total DESC, low) AS name
FROM (SELECT DISTINCT code FROM named) LEFT JOIN best USING (code) GROUP BY code
"""
CONDITION_PREVALENCE_SQL = _sql_prefix() + """,
spans AS (
  SELECT patient, CAST(sc AS BIGINT) AS code, date_trunc('month', start)::DATE AS a, date_trunc('month', stop)::DATE AS b
  FROM cls WHERE reason IS NULL AND start IS NOT NULL),
having_it AS (
  SELECT DISTINCT patient, code, unnest(generate_series(a, least(greatest(coalesce(b, latest), a), latest), INTERVAL 1 MONTH))::DATE AS month
  FROM spans, (SELECT max(a) AS latest FROM spans)),
since AS (SELECT *, min(month) OVER (PARTITION BY patient, code) AS onset FROM having_it)
SELECT code, month, count(*)::BIGINT AS patients, count_if(month = onset)::BIGINT AS new_patients FROM since GROUP BY code, month
"""


def condition_names(spark: SparkSession, base: str) -> DataFrame:
    """One readable name per condition code: its most frequent description, in the most frequent spelling.

    Runs of white space count as one space and case does not tell names apart. Ties go to
    the first in code-point order. A code that has only empty descriptions has a null name.
    """
    raw = read_condition_table(spark, table_path(base, "conditions"))
    name = F.btrim(F.regexp_replace("description", _SPACES, " "))
    rows = raw.select(parsed_code("code").alias("code"), F.when(name != "", name).alias("name")).where(F.col("code").isNotNull())
    spelt = rows.groupBy("code", "name").agg(F.count(F.lit(1)).alias("n"))
    names = spelt.groupBy("code", F.lower("name").alias("low")).agg(F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "name")).alias("best"))
    first = F.min(F.when(F.col("low").isNotNull(), F.struct(-F.col("n"), "low", F.col("best.name").alias("name"))))
    return names.groupBy("code").agg(first.alias("first")).select("code", "first.name")


def _month(time: str) -> Column:
    """Months since year 0 of a time in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def condition_prevalence(spark: SparkSession, base: str) -> DataFrame:
    """How many patients have each condition in each month, and how many have it for the first time.

    A condition lasts from the month of its start to that of its stop, or to the latest
    month in which any condition starts. Overlapping records of one patient count once:
    each adds only the months that earlier ones leave open. Months are then counted from
    how many patients join and leave, so no row per patient and month is made.
    """
    raw = read_condition_table(spark, table_path(base, "conditions"))
    rows = raw.select("patient", parsed_code("code").alias("code"), _month("start").alias("a"), _month("stop").alias("b"))
    rows = rows.where(F.col("code").isNotNull() & F.col("a").isNotNull())
    last = F.lit(rows.agg(F.max("a")).first()[0]).cast("int")
    until = F.least(F.greatest(F.coalesce("b", last), "a"), last)
    spans = rows.groupBy("patient", "code", "a").agg(F.max(until).alias("b"))  # a row per month of onset at most
    earlier = Window.partitionBy("patient", "code").orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.max("b").over(earlier))
    opens = F.greatest("a", F.col("covered") + 1)
    join = F.struct(opens.alias("month"), F.lit(1).alias("change"), F.col("covered").isNull().cast("int").alias("new"))
    leave = F.struct((F.col("b") + 1).alias("month"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    changes = spans.where(opens <= F.col("b")).select("code", F.inline(F.array(join, leave)))
    monthly = changes.groupBy("code", "month").agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
    by_month = Window.partitionBy("code").orderBy("month")
    levels = monthly.select("code", "month", "new", F.sum("change").over(by_month).alias("patients"), F.lead("month").over(by_month).alias("next"))
    months = levels.where("patients > 0").select("code", "patients", "new", F.posexplode(F.sequence("month", F.col("next") - 1)).alias("i", "month"))
    return months.select(
        "code",
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "patients",
        F.when(F.col("i") == 0, F.col("new")).otherwise(0).cast("bigint").alias("new_patients"),
    )
