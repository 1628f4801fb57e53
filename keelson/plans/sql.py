"""Run user SQL over DataFrames registered under session names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import pricing
from keelson.sources.tables import read_table


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register every keyword argument as a temporary view of that name and run ``sql``.

    Views are session-scoped, so concurrent sessions do not see each other's names.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")
    return spark.sql(sql)


# Daily toll revenue and daily export deliveries in one report, written with chained
# CTEs and quoted names.
DAILY_ACTIVITY_SQL = r"""
WITH charged AS (
    SELECT to_date(o.crossing_time) AS `crossing date`,
           CASE WHEN o.vehicle_type = 'motorcycle' THEN 0
                WHEN t.vehicle_type IS NULL THEN NULL
                WHEN o.prev_crossing_time IS NOT NULL AND o.crossing_time <= o.prev_crossing_time + INTERVAL 4 HOURS
                     THEN t.repeat_toll
                ELSE t.full_toll END AS `toll amount`
    FROM `crossings in order` o LEFT JOIN toll_tariff t ON o.vehicle_type = t.vehicle_type
),
revenue AS (
    SELECT 'toll revenue' AS report, `crossing date` AS day, CAST(sum(`toll amount`) AS BIGINT) AS value
    FROM charged GROUP BY `crossing date`
),
deliveries AS (
    SELECT 'export files delivered' AS report, to_date(modified_at) AS day, count(*) AS value
    FROM name_exports GROUP BY to_date(modified_at)
)
SELECT * FROM revenue UNION ALL SELECT * FROM deliveries
"""


def sql_over_registered_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report in SQL over the crossings, tariff and export tables registered as views.

    Each crossing comes with the one before. A ``LAG`` in the statement would send all crossings of one plate to one task.
    """
    crossings = pricing.dedupe_crossings(pricing.type_crossings(read_table(spark, tables_dir, "toll_crossings")))
    tables = {
        "crossings in order": pricing.with_previous_crossing(crossings),
        "toll_tariff": read_table(spark, tables_dir, "toll_tariff"),
        "name_exports": read_table(spark, tables_dir, "name_envelopes"),
    }
    return sql_over_views(spark, DAILY_ACTIVITY_SQL, **tables)
