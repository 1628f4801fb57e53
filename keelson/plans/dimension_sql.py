"""Reference SQL (DuckDB dialect) for the dimension queries, batch 1 and default
parameters, over the tables registered as views under their own names."""

_FP = "sha256(concat_ws('||', {p}name, {p}city, {p}email))"

_PARTS = f"""
WITH src AS (SELECT customer_id, name, city, email, update_date, {_FP.format(p='')} AS fp
             FROM customer_updates WHERE batch_no = 1),
tgt AS (SELECT *, {_FP.format(p='')} AS fp FROM customer_dim),
changed AS (
    SELECT s.customer_id, s.name, s.city, s.email, s.update_date,
           t.customer_id AS t_id, t.name AS t_name, t.city AS t_city, t.email AS t_email, t.start_date AS t_start
    FROM src s JOIN tgt t ON s.customer_id = t.customer_id AND t.is_current = 'Y' AND s.fp <> t.fp
),
expired AS (SELECT t_id AS customer_id, t_name AS name, t_city AS city, t_email AS email, t_start AS start_date,
                   update_date AS end_date, 'N' AS is_current FROM changed),
new_rows AS (SELECT customer_id, name, city, email, update_date AS start_date, '9999-12-31' AS end_date,
                    'Y' AS is_current FROM src),
carried AS (
    SELECT customer_id, name, city, email, start_date, end_date, is_current FROM tgt t
    WHERE t.is_current IS DISTINCT FROM 'Y'
       OR NOT EXISTS (SELECT 1 FROM src s WHERE s.customer_id = t.customer_id)
)
"""

DIMENSION_FINGERPRINTS_SQL = f"""
SELECT 'target' AS origin, customer_id, {_FP.format(p='')} AS hash_value FROM customer_dim
UNION ALL
SELECT 'source', customer_id, {_FP.format(p='')} FROM customer_updates
"""

SCD2_CHANGED_ROWS_SQL = _PARTS + "SELECT customer_id, name, city, email, update_date FROM changed"
SCD2_EXPIRED_VERSIONS_SQL = _PARTS + "SELECT * FROM expired"
SCD2_NEW_VERSIONS_SQL = _PARTS + "SELECT * FROM new_rows"
SCD2_CARRIED_ROWS_SQL = _PARTS + "SELECT * FROM carried"
SCD2_DIMENSION_MERGE_SQL = _PARTS + """
SELECT * FROM carried UNION ALL SELECT * FROM expired UNION ALL SELECT * FROM new_rows
"""

SCD2_STAGE_COUNTS_SQL = _PARTS + """
SELECT 'target' AS stage, (SELECT count(*) FROM customer_dim) AS n_rows
UNION ALL SELECT 'source', (SELECT count(*) FROM src)
UNION ALL SELECT 'changed', (SELECT count(*) FROM changed)
UNION ALL SELECT 'expired', (SELECT count(*) FROM expired)
UNION ALL SELECT 'new', (SELECT count(*) FROM new_rows)
UNION ALL SELECT 'carried', (SELECT count(*) FROM carried)
UNION ALL SELECT 'final', (SELECT count(*) FROM carried) + (SELECT count(*) FROM expired) + (SELECT count(*) FROM new_rows)
"""

SCD2_MERGE_KEEP_UNCHANGED_SQL = _PARTS + """
, stays AS (
    SELECT customer_id, name, city, email, start_date, end_date, is_current FROM tgt t
    WHERE t.is_current IS DISTINCT FROM 'Y'
       OR NOT EXISTS (SELECT 1 FROM src s WHERE s.customer_id = t.customer_id)
       OR EXISTS (SELECT 1 FROM src s WHERE s.customer_id = t.customer_id AND s.fp = t.fp)
), fresh AS (
    SELECT customer_id, name, city, email, update_date AS start_date, '9999-12-31' AS end_date, 'Y' AS is_current
    FROM src s WHERE NOT EXISTS (SELECT 1 FROM tgt t WHERE t.is_current = 'Y'
                                 AND t.customer_id = s.customer_id AND t.fp = s.fp)
)
SELECT * FROM stays UNION ALL SELECT * FROM expired UNION ALL SELECT * FROM fresh
"""

SCD2_MERGE_NULL_SAFE_SQL = """
WITH src AS (SELECT * FROM customer_updates WHERE batch_no = 1),
expired AS (
    SELECT t.customer_id, t.name, t.city, t.email, t.start_date, s.update_date AS end_date, 'N' AS is_current
    FROM src s JOIN customer_dim t ON s.customer_id = t.customer_id AND t.is_current = 'Y'
     AND (s.name IS DISTINCT FROM t.name OR s.city IS DISTINCT FROM t.city OR s.email IS DISTINCT FROM t.email)
),
carried AS (
    SELECT customer_id, name, city, email, start_date, end_date, is_current FROM customer_dim t
    WHERE t.is_current IS DISTINCT FROM 'Y' OR NOT EXISTS (SELECT 1 FROM src s WHERE s.customer_id = t.customer_id)
)
SELECT * FROM carried UNION ALL SELECT * FROM expired
UNION ALL SELECT customer_id, name, city, email, update_date, '9999-12-31', 'Y' FROM src
"""

CURRENT_DIMENSION_SQL = "SELECT * FROM customer_dim WHERE is_current = 'Y'"

DIMENSION_AS_OF_DATE_SQL = """
SELECT customer_id, name, city, email, start_date, end_date FROM customer_dim
WHERE customer_id IS NOT NULL AND start_date <= '2024-03-15' AND '2024-03-15' < end_date
"""

DIMENSION_INTEGRITY_REPORT_SQL = """
WITH d AS (SELECT * FROM customer_dim WHERE customer_id IS NOT NULL),
per_key AS (
    SELECT customer_id, count(*) AS n_versions, count(*) FILTER (WHERE is_current = 'Y') AS n_open,
           coalesce(bool_or(end_date < start_date), false) AS inverted
    FROM d GROUP BY customer_id
),
seq AS (
    SELECT customer_id, start_date,
           lag(end_date) OVER (PARTITION BY customer_id ORDER BY start_date, end_date) AS prev_end
    FROM d WHERE start_date IS NOT NULL AND end_date IS NOT NULL
),
pairs AS (
    SELECT customer_id, bool_or(prev_end > start_date) AS overlap, bool_or(prev_end < start_date) AS gap
    FROM seq WHERE prev_end IS NOT NULL GROUP BY customer_id
)
SELECT k.customer_id, n_versions, n_open, inverted, coalesce(overlap, false) AS overlap, coalesce(gap, false) AS gap
FROM per_key k LEFT JOIN pairs p USING (customer_id)
WHERE n_open <> 1 OR inverted OR coalesce(overlap, false) OR coalesce(gap, false)
"""

UPDATE_BATCH_LATEST_SQL = """
SELECT customer_id, name, city, email, update_date, batch_no FROM customer_updates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, update_date DESC NULLS LAST,
                           name ASC NULLS FIRST, city ASC NULLS FIRST, email ASC NULLS FIRST) = 1
"""

UPDATE_BATCH_CHECKS_SQL = r"""
WITH u AS (
    SELECT *, count(*) OVER (PARTITION BY batch_no, customer_id) AS n_same FROM customer_updates
), o AS (
    SELECT customer_id, max(start_date) AS open_start FROM customer_dim
    WHERE is_current = 'Y' AND customer_id IS NOT NULL GROUP BY customer_id
), r AS (
    SELECT u.batch_no, u.customer_id, u.update_date,
           CASE WHEN u.customer_id IS NULL THEN 'null_key'
                WHEN NOT coalesce(regexp_matches(u.update_date, '^\d{4}-\d{2}-\d{2}$')
                                  AND try_strptime(u.update_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'null_date'
                WHEN n_same > 1 THEN 'duplicate_key'
                WHEN u.update_date <= o.open_start THEN 'late_date' END AS reason
    FROM u LEFT JOIN o ON u.customer_id = o.customer_id
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CUSTOMER_EMAIL_CLUSTERS_SQL = r"""
WITH RECURSIVE ids AS (SELECT DISTINCT customer_id FROM customer_dim WHERE customer_id IS NOT NULL),
edges AS (
    SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM customer_dim
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
),
links AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM edges a JOIN edges b ON a.e = b.e WHERE a.e <> ''),
reach(src, dst) AS (
    SELECT customer_id, customer_id FROM ids
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS customer_id, min(dst) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY src
"""

DIMENSION_HISTORY_LISTING_SQL = """
SELECT * FROM customer_dim ORDER BY customer_id ASC NULLS FIRST, start_date ASC NULLS FIRST
"""

SCD2_CHANGE_DETAILS_SQL = _PARTS + """
SELECT customer_id, t_start AS start_date, update_date,
       list_filter([CASE WHEN name IS DISTINCT FROM t_name THEN 'name' END,
                    CASE WHEN city IS DISTINCT FROM t_city THEN 'city' END,
                    CASE WHEN email IS DISTINCT FROM t_email THEN 'email' END], lambda x: x IS NOT NULL) AS changed_columns
FROM changed
"""

DIMENSION_TIMELINE_SQL = r"""
WITH images AS (
    SELECT customer_id, name, city, email, start_date AS d, 0 AS from_update, NULL AS batch_no, is_current, end_date FROM customer_dim
    UNION ALL
    SELECT customer_id, name, city, email, update_date, 1, batch_no, NULL, NULL FROM customer_updates
), daily AS (
    SELECT * FROM images
    WHERE customer_id IS NOT NULL AND regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, d
        ORDER BY from_update DESC, batch_no DESC NULLS LAST, (is_current = 'Y') DESC NULLS LAST, end_date DESC NULLS LAST,
                 name NULLS FIRST, city NULLS FIRST, email NULLS FIRST) = 1
), marked AS (
    SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR city IS DISTINCT FROM lag(city) OVER w
              OR email IS DISTINCT FROM lag(email) OVER w AS starts
    FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY d)
), last_images AS (
    SELECT customer_id, CASE WHEN from_update = 0 AND is_current <> 'Y' AND end_date > d AND regexp_matches(end_date, '^\d{4}-\d{2}-\d{2}$')
                                  AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL THEN end_date END AS closed_on
    FROM daily QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d DESC) = 1
), versions AS (
    SELECT *, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS next_start FROM marked WHERE starts
)
SELECT v.customer_id, v.name, v.city, v.email, v.d AS start_date, coalesce(next_start, closed_on, '9999-12-31') AS end_date,
       CASE WHEN next_start IS NULL AND closed_on IS NULL THEN 'Y' ELSE 'N' END AS is_current
FROM versions v JOIN last_images USING (customer_id)
"""
