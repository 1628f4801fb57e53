"""Reference SQL (DuckDB dialect) for the toll queries, over the tables registered as
views under their own names. Tests compare each Spark query with its statement here."""

# Crossings typed, de-duplicated (first copy received per txn_id) and ordered per vehicle.
_CROSSINGS = r"""
WITH trimmed AS (
    SELECT *, regexp_replace(crossing_time, '^\s+|\s+$', '', 'g') AS s FROM toll_crossings
), typed AS (
    SELECT txn_id, vehicle_no, vehicle_type, received_at, crossing_time AS raw_time,
           CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$')
                THEN try_strptime(substr(s, 1, 10) || ' ' || substr(s, 12, 5)
                                  || CASE WHEN length(s) = 19 THEN substr(s, 17, 3) ELSE ':00' END,
                                  '%Y-%m-%d %H:%M:%S') END AS crossing_time
    FROM trimmed
), deduped AS (
    SELECT txn_id, vehicle_no, vehicle_type, crossing_time, received_at,
           count(*) OVER (PARTITION BY txn_id) AS n_copies
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at) = 1
), prev AS (
    SELECT *, lag(crossing_time) OVER (PARTITION BY vehicle_no
                                       ORDER BY crossing_time ASC NULLS FIRST, txn_id) AS prev_crossing_time
    FROM deduped
), charged AS (
    SELECT p.*, CAST(p.crossing_time AS DATE) AS crossing_date,
           coalesce(prev_crossing_time IS NOT NULL
                    AND p.crossing_time <= prev_crossing_time + INTERVAL 4 HOUR, false) AS is_repeat,
           t.full_toll, t.repeat_toll, t.vehicle_type AS tariff_type
    FROM prev p LEFT JOIN toll_tariff t ON p.vehicle_type = t.vehicle_type
), priced AS (
    SELECT *, CASE WHEN vehicle_type = 'motorcycle' THEN 0
                   WHEN tariff_type IS NULL THEN NULL
                   WHEN is_repeat THEN repeat_toll ELSE full_toll END AS toll_amount
    FROM charged
)
"""

CROSSINGS_TYPED_SQL = _CROSSINGS + """
SELECT txn_id, vehicle_no, vehicle_type, crossing_time, received_at,
       raw_time IS NOT NULL AND crossing_time IS NULL AS bad_time
FROM typed
"""

CROSSINGS_DEDUPE_SQL = _CROSSINGS + """
SELECT txn_id, vehicle_no, vehicle_type, crossing_time, received_at, n_copies FROM deduped
"""

CROSSING_PREVIOUS_TIME_SQL = _CROSSINGS + """
SELECT txn_id, vehicle_no, crossing_time, prev_crossing_time FROM prev
"""

CROSSING_CHARGES_SQL = _CROSSINGS + """
SELECT txn_id, vehicle_no, vehicle_type, crossing_time, crossing_date, is_repeat, toll_amount FROM priced
"""

DAILY_TOLL_REVENUE_SQL = _CROSSINGS + """
SELECT crossing_date, CAST(sum(toll_amount) AS BIGINT) AS total_toll
FROM priced GROUP BY crossing_date ORDER BY crossing_date
"""

DAILY_REVENUE_RANGE_SQL = _CROSSINGS + """
SELECT crossing_date, CAST(sum(toll_amount) AS BIGINT) AS total_toll
FROM priced WHERE crossing_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
GROUP BY crossing_date
"""

REVENUE_BY_DAY_AND_TYPE_SQL = _CROSSINGS + """
SELECT crossing_date, vehicle_type, count(*) AS n_crossings, count(*) FILTER (WHERE is_repeat) AS n_repeats,
       CAST(sum(toll_amount) AS BIGINT) AS total_toll
FROM priced GROUP BY crossing_date, vehicle_type
"""

VEHICLE_DAILY_CHARGES_SQL = _CROSSINGS + """
SELECT vehicle_no, crossing_date, count(*) AS n_crossings, count(*) FILTER (WHERE is_repeat) AS n_repeats,
       count(*) FILTER (WHERE toll_amount IS NULL) AS n_unpriced, CAST(sum(toll_amount) AS BIGINT) AS total_toll
FROM priced GROUP BY vehicle_no, crossing_date
"""

VEHICLE_MONTHLY_STATEMENT_SQL = _CROSSINGS + """
SELECT vehicle_no, CAST(date_trunc('month', crossing_date) AS DATE) AS month, count(*) AS n_crossings,
       count(*) FILTER (WHERE toll_amount = 0) AS n_free,
       count(*) FILTER (WHERE is_repeat AND toll_amount > 0) AS n_discounted,
       count(*) FILTER (WHERE NOT is_repeat AND toll_amount > 0) AS n_full,
       count(*) FILTER (WHERE toll_amount IS NULL) AS n_unpriced,
       CAST(coalesce(sum(toll_amount), 0) AS BIGINT) AS amount_due
FROM priced WHERE vehicle_no IS NOT NULL AND crossing_date IS NOT NULL
GROUP BY 1, 2
"""

REPEAT_SHARE_DAILY_SQL = _CROSSINGS + """
SELECT crossing_date, count(*) AS n_priced, count(*) FILTER (WHERE is_repeat) AS n_repeats,
       CAST(coalesce(sum(full_toll - repeat_toll) FILTER (WHERE is_repeat), 0) AS BIGINT) AS discount_given,
       count(*) FILTER (WHERE is_repeat) / count(*) AS repeat_share
FROM priced WHERE crossing_date IS NOT NULL AND toll_amount > 0
GROUP BY crossing_date
"""

UNPRICED_CROSSINGS_SQL = _CROSSINGS + """
SELECT txn_id, vehicle_no, vehicle_type, crossing_time,
       CASE WHEN vehicle_type IS NULL THEN 'null_class' ELSE 'unknown_class' END AS reason
FROM priced WHERE toll_amount IS NULL
"""

VEHICLE_TRIP_SESSIONS_SQL = _CROSSINGS + """
, timed AS (
    SELECT txn_id, vehicle_no, crossing_time,
           lag(crossing_time) OVER (PARTITION BY vehicle_no ORDER BY crossing_time, txn_id) AS p
    FROM deduped WHERE vehicle_no IS NOT NULL AND crossing_time IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN p IS NULL OR crossing_time > p + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_no ORDER BY crossing_time, txn_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
    FROM timed
)
SELECT vehicle_no, CAST(trip_no AS INTEGER) AS trip_no, min(crossing_time) AS trip_start,
       max(crossing_time) AS trip_end, count(*) AS n_crossings, arg_min(txn_id, (crossing_time, txn_id)) AS first_txn_id
FROM numbered GROUP BY vehicle_no, trip_no
"""

HOURLY_CROSSING_COUNTS_SQL = _CROSSINGS + """
SELECT date_trunc('hour', crossing_time) AS hour_start, count(*) AS n_crossings,
       count(DISTINCT vehicle_no) AS n_vehicles
FROM deduped WHERE crossing_time IS NOT NULL GROUP BY 1
"""

PLATE_TYPE_CONFLICTS_SQL = _CROSSINGS + """
SELECT vehicle_no, count(DISTINCT vehicle_type) AS n_types, list_sort(list(DISTINCT vehicle_type)) AS types,
       count(*) AS n_crossings
FROM deduped WHERE vehicle_no IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY vehicle_no HAVING count(DISTINCT vehicle_type) >= 2
"""

FREQUENT_VEHICLES_TOP_K_SQL = _CROSSINGS + """
SELECT CAST(row_number() OVER (ORDER BY n_crossings DESC, vehicle_no) AS INTEGER) AS rnk, vehicle_no, n_crossings
FROM (SELECT vehicle_no, count(*) AS n_crossings FROM deduped WHERE vehicle_no IS NOT NULL GROUP BY vehicle_no)
QUALIFY rnk <= 20
"""

LATE_ARRIVAL_REPORT_SQL = _CROSSINGS + """
, delays AS (
    SELECT CAST(crossing_time AS DATE) AS crossing_date,
           CAST(trunc((epoch_us(received_at) - epoch_us(crossing_time)) / 1000000) AS BIGINT) AS delay
    FROM typed WHERE crossing_time IS NOT NULL
)
SELECT crossing_date, count(*) AS n_rows, count(*) FILTER (WHERE delay > 86400) AS n_late,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY crossing_date
"""

CLASS_IMPUTATION_BY_PLATE_SQL = _CROSSINGS + """
, known AS (
    SELECT d.*, t.vehicle_type IS NOT NULL AS is_known
    FROM deduped d LEFT JOIN toll_tariff t ON d.vehicle_type = t.vehicle_type
), usual AS (
    SELECT vehicle_no, arg_min(vehicle_type, (-n, vehicle_type)) AS imputed_type
    FROM (SELECT vehicle_no, vehicle_type, count(*) AS n FROM known
          WHERE is_known AND vehicle_no IS NOT NULL AND vehicle_no <> 'UNREAD' GROUP BY 1, 2)
    GROUP BY vehicle_no
)
SELECT k.txn_id, k.vehicle_no, k.vehicle_type, u.imputed_type
FROM known k LEFT JOIN usual u ON k.vehicle_no = u.vehicle_no
WHERE NOT k.is_known
"""

# For every day, the crossings known at its close (6 hours after its end) are charged anew among themselves.
DAILY_CLOSE_RESTATEMENT_SQL = _CROSSINGS + """
, days AS (
    SELECT DISTINCT crossing_date AS d, crossing_date + INTERVAL 30 HOUR AS closes FROM priced WHERE crossing_date IS NOT NULL
), known AS (
    SELECT d, txn_id, crossing_time, vehicle_type,
           lag(crossing_time) OVER (PARTITION BY d, vehicle_no ORDER BY crossing_time ASC NULLS FIRST, txn_id) AS prev_time
    FROM deduped JOIN days ON received_at < closes AND crossing_time > d - INTERVAL 2 DAY AND crossing_time < closes
), at_close AS (
    SELECT k.txn_id, CASE WHEN k.vehicle_type = 'motorcycle' THEN 0
                          WHEN k.crossing_time <= k.prev_time + INTERVAL 4 HOUR THEN t.repeat_toll ELSE t.full_toll END AS amount
    FROM known k LEFT JOIN toll_tariff t USING (vehicle_type) WHERE CAST(k.crossing_time AS DATE) = d
)
SELECT crossing_date, CAST(coalesce(sum(a.amount), 0) AS BIGINT) AS closed_total,
       CAST(coalesce(sum(p.toll_amount), 0) AS BIGINT) AS final_total,
       CAST(coalesce(sum(p.toll_amount), 0) - coalesce(sum(a.amount), 0) AS BIGINT) AS adjustment,
       count(*) - count(a.txn_id) AS n_late,
       count(*) FILTER (a.txn_id IS NOT NULL AND a.amount IS DISTINCT FROM p.toll_amount) AS n_repriced
FROM priced p LEFT JOIN at_close a USING (txn_id) WHERE crossing_date IS NOT NULL GROUP BY crossing_date
"""

# Everything received by the end of each week is charged in full; a posting is what changed since the week before.
TOLL_LEDGER_SQL = _CROSSINGS + """
, weeks AS (
    SELECT DISTINCT CAST(date_trunc('week', received_at) AS DATE) AS week_start FROM deduped
), known AS (
    SELECT week_start, d.*, lag(crossing_time) OVER (PARTITION BY week_start, vehicle_no ORDER BY crossing_time ASC NULLS FIRST, txn_id) AS before
    FROM weeks JOIN deduped d ON d.received_at < week_start + INTERVAL 7 DAY
), amounts AS (
    SELECT week_start, txn_id, CAST(crossing_time AS DATE) AS crossing_date,
           CASE WHEN k.vehicle_type = 'motorcycle' THEN 0 WHEN coalesce(crossing_time <= before + INTERVAL 4 HOUR, false) THEN repeat_toll
                ELSE full_toll END AS amount
    FROM known k LEFT JOIN toll_tariff t ON k.vehicle_type = t.vehicle_type
), steps AS (
    SELECT *, row_number() OVER w AS nth, lag(amount) OVER w AS old FROM amounts WINDOW w AS (PARTITION BY txn_id ORDER BY week_start)
)
SELECT week_start, crossing_date, count(*) FILTER (WHERE nth = 1) AS n_new, count(*) FILTER (WHERE nth > 1) AS n_repriced,
       CAST(sum(coalesce(amount, 0) - coalesce(old, 0)) AS BIGINT) AS amount
FROM steps WHERE nth = 1 OR amount IS DISTINCT FROM old GROUP BY week_start, crossing_date
"""
