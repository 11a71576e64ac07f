"""Market views over the posting store: which skills are asked for and what is paid where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import NS
from ..functions import fields as FL

# Relative accuracy parameter of the mergeable quantile sketch (1/accuracy is the rank error).
QUANTILE_ACCURACY = 10_000


def skill_demand(postings: DataFrame) -> DataFrame:
    """Per skill tag: stored postings asking for it, how many were judged relevant and how many were sent.

    The skill list is split back into tags; a posting naming a tag twice counts
    once for it.  Counting is a partial aggregate, so a tag carried by a third
    of all postings is reduced in every task before the shuffle.
    """
    tags = postings.where(F.col("skills").isNotNull() & (F.col("skills") != NS)).select(
        "id", "is_relevant", "sent_to_telegram",
        F.explode(F.array_distinct(F.split("skills", ", "))).alias("skill"),
    ).where(F.col("skill") != "")
    return tags.groupBy("skill").agg(
        F.count("*").cast("bigint").alias("postings"),
        F.count_if(F.col("is_relevant").eqNullSafe(True)).cast("bigint").alias("relevant"),
        F.count_if(F.col("sent_to_telegram").eqNullSafe(True)).cast("bigint").alias("sent"),
    )


def salary_by_city(postings: DataFrame) -> DataFrame:
    """Per city and currency: postings, postings with a numeric salary, bounds and the median midpoint.

    Bounds come from re-reading the shown salary text with the salary rules; the
    median uses a mergeable quantile sketch, so no group is collected in one task.
    """
    parts = postings.select(
        "location",
        F.coalesce(FL.salary_currency("salary"), F.lit("")).alias("currency"),
        FL.salary_parts("salary").alias("p"),
    )
    lo, hi = F.col("p.salary_min"), F.col("p.salary_max")
    mid = (F.coalesce(lo, hi) + F.coalesce(hi, lo)).cast("double") / 2
    return parts.groupBy("location", "currency").agg(
        F.count("*").cast("bigint").alias("postings"),
        F.count(mid).cast("bigint").alias("with_salary"),
        F.min(lo).alias("salary_min"),
        F.max(hi).alias("salary_max"),
        F.percentile_approx(mid, 0.5, QUANTILE_ACCURACY).alias("median_mid"),
    )


# ---------------------------------------------------------------- DuckDB statements of the same results
# Each states, in DuckDB SQL over the tables registered as views, what the job of
# the same name returns for the day 2026-02-27; the tests compare the two.

SKILL_DEMAND_SQL = """
SELECT skill, count(*)::BIGINT AS postings,
       count(*) FILTER (WHERE is_relevant IS TRUE)::BIGINT AS relevant,
       count(*) FILTER (WHERE sent_to_telegram IS TRUE)::BIGINT AS sent
FROM (
  SELECT DISTINCT id, is_relevant, sent_to_telegram, unnest(string_split(skills, ', ')) AS skill
  FROM postings WHERE skills IS NOT NULL AND skills <> 'Не указано'
)
WHERE skill <> ''
GROUP BY skill
"""
