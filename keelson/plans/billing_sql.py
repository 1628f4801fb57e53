"""Reference SQL (DuckDB dialect) for the billing job with its default columns and prices."""

EVENT_LOG_BILLING_SQL = """
WITH once AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events),
ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type NULLS FIRST) AS before
    FROM once
), charged AS (
    SELECT CAST(ts AS DATE) AS event_date, user_id,
           CASE WHEN ts <= before + INTERVAL 4 HOUR THEN repeated ELSE full_price END AS charge
    FROM ordered LEFT JOIN (VALUES ('view', 0, 0), ('click', 40, 20), ('signup', 70, 30), ('purchase', 80, 40))
                           AS t(event_type, full_price, repeated) USING (event_type)
    WHERE ts IS NOT NULL
), payers AS (
    SELECT event_date, user_id, count(*) AS n, coalesce(sum(charge), 0) AS charge FROM charged GROUP BY ALL
)
SELECT event_date, CAST(sum(n) OVER (PARTITION BY event_date) AS BIGINT) AS n_events,
       CAST(sum(charge) OVER (PARTITION BY event_date) AS BIGINT) AS total_charge,
       user_id AS top_user, CAST(charge AS BIGINT) AS top_charge
FROM payers QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY charge DESC, user_id NULLS LAST) = 1
"""
