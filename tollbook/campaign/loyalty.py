"""Qualification streaks and weekly transitions. Window functions run over one row per phone and week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    row_number,
)

from tollbook.schemas import FACT_PHONE, PHONE


def find_qualifying_streaks(fact: DataFrame) -> DataFrame:
    """Find each phone's streaks of consecutive qualifying weeks and flag the longest (the latest if tied)."""
    qualifying_weeks = fact.withColumnRenamed(FACT_PHONE, PHONE)
    row_num = row_number().over(Window.partitionBy(PHONE).orderBy("reporting_date"))
    # Gaps and islands: subtracting row_num weeks maps every row in a streak to the same date.
    streaks = (
        qualifying_weeks.withColumn("run", date_sub("reporting_date", 7 * row_num))
        .groupBy(PHONE, "run")
        .agg(
            F.min("reporting_date").alias("first_week"),
            F.max("reporting_date").alias("last_week"),
            count("*").alias("week_count"),
            F.sum("total_revenue").alias("streak_revenue"),
        )
    )
    longest_first = Window.partitionBy(PHONE).orderBy(
        desc("week_count"), desc("first_week")
    )
    return streaks.drop("run").withColumn(
        "is_longest", row_number().over(longest_first) == 1
    )


def count_weekly_transitions(fact: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed qualifiers per week. A phone lapses the week after a streak ends."""
    phone_window = Window.partitionBy(FACT_PHONE).orderBy("reporting_date")
    date_gaps = fact.select(
        "reporting_date",
        datediff("reporting_date", lag("reporting_date").over(phone_window)).alias(
            "days_since"
        ),
        datediff(lead("reporting_date").over(phone_window), "reporting_date").alias(
            "days_until"
        ),
    )
    transitions = date_gaps.selectExpr("""stack(2,
            reporting_date,
            CASE WHEN days_since IS NULL THEN 'new' WHEN days_since = 7 THEN 'retained' ELSE 'returned' END,
            date_add(reporting_date, 7),
            if(days_until <=> 7, NULL, 'lapsed')
        ) AS (reporting_date, move)""")
    statuses = ("new", "retained", "returned", "lapsed")
    counts = [
        count_if(col("move") == status).alias(f"{status}_count") for status in statuses
    ]
    return transitions.filter("move IS NOT NULL").groupBy("reporting_date").agg(*counts)
