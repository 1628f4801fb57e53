"""Reference SQL (DuckDB) for the SQL-over-views report."""

from keelson.plans.tolls_sql import DAILY_TOLL_REVENUE_SQL

DAILY_ACTIVITY_REFERENCE_SQL = (
    "SELECT 'toll revenue' AS report, crossing_date AS day, total_toll AS value FROM ("
    + DAILY_TOLL_REVENUE_SQL
    + ") UNION ALL SELECT 'export files delivered', CAST(modified_at AS DATE), count(*) FROM name_envelopes GROUP BY 2"
)
