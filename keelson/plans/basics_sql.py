"""Reference SQL (DuckDB) for the single-step queries."""

_TIME = r"""CASE WHEN regexp_matches(regexp_replace(crossing_time, '^\s+|\s+$', '', 'g'),
                    '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$')
     THEN try_strptime(substr(regexp_replace(crossing_time, '^\s+|\s+$', '', 'g'), 1, 10) || ' '
                       || substr(regexp_replace(crossing_time, '^\s+|\s+$', '', 'g'), 12, 5)
                       || CASE WHEN length(regexp_replace(crossing_time, '^\s+|\s+$', '', 'g')) = 19
                               THEN substr(regexp_replace(crossing_time, '^\s+|\s+$', '', 'g'), 17, 3)
                               ELSE ':00' END, '%Y-%m-%d %H:%M:%S') END"""

SCAN_INFERRED_SQL = "SELECT * FROM customer_dim"
WRITE_TABLE_SQL = "SELECT * FROM toll_tariff"
PROJECT_RENAME_SQL = "SELECT customer_id AS key, city AS new_city, update_date AS effective_date FROM customer_updates"
DERIVE_COLUMNS_SQL = f"SELECT txn_id, {_TIME} AS crossing_ts, CAST({_TIME} AS DATE), 'plaza_feed' FROM toll_crossings"
FILTER_PREDICATES_SQL = """
SELECT * FROM customer_dim WHERE customer_id IS NOT NULL AND is_current = 'Y' AND start_date <> end_date
  AND start_date <= '9999-12-31'
"""
CASE_WHEN_SQL = """
SELECT txn_id, vehicle_type, CASE WHEN vehicle_type = 'motorcycle' THEN 'free' WHEN vehicle_type = 'car' THEN 'light'
       WHEN vehicle_type IN ('bus', 'truck') THEN 'heavy' END FROM toll_crossings
"""
COUNT_ROWS_SQL = "SELECT count(*) AS total_counts FROM toll_crossings"
SUM_BY_KEY_SQL = """
SELECT c.vehicle_type, CAST(sum(t.full_toll) AS BIGINT) FROM toll_crossings c
LEFT JOIN toll_tariff t ON c.vehicle_type = t.vehicle_type GROUP BY c.vehicle_type
"""
ORDER_BY_SQL = "SELECT * FROM toll_tariff ORDER BY vehicle_type ASC NULLS FIRST"
UNION_ALL_SQL = """
SELECT customer_id, name, city, email, 'closed' FROM customer_dim WHERE is_current = 'N'
UNION ALL SELECT customer_id, name, city, email, 'open' FROM customer_dim WHERE is_current = 'Y'
UNION ALL SELECT customer_id, name, city, email, 'update' FROM customer_updates
"""
CONCAT_FIELDS_SQL = "SELECT customer_id, concat_ws('||', name, city, email) FROM customer_dim"
PARSE_TIMESTAMP_SQL = f"SELECT txn_id, crossing_time, {_TIME} FROM toll_crossings"
EVENT_DATE_SQL = f"SELECT txn_id, CAST({_TIME} AS DATE) FROM toll_crossings"
ADD_INTERVAL_SQL = f"SELECT txn_id, {_TIME} + INTERVAL 4 HOUR FROM toll_crossings"
