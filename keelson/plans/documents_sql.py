"""Reference SQL (DuckDB dialect) for the order document queries, over the tables
registered as views under their own names."""

_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_PRICE_OK = r"coalesce(regexp_matches(" + _TRIM.format("x['price']") + r", '^[0-9]+(\.[0-9]+)?$'), false)"
_QTY_OK = (
    r"coalesce(regexp_matches(" + _TRIM.format("x['quantity']") + r", '^[0-9]+$') AND regexp_matches("
    + _TRIM.format("x['quantity']") + r", '[1-9]'), false)"
)
_ISO_OK = r"coalesce(regexp_matches({0}, '^\d{{4}}-\d{{2}}-\d{{2}}$') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL, false)"

_ITEMS = f"""
WITH d AS (SELECT row_number() OVER () AS rid, * FROM order_docs),
it AS (SELECT rid, order_id, order_date, unnest(items) AS x, generate_subscripts(items, 1) AS item_no FROM d),
iv AS (SELECT *, {_PRICE_OK} AS price_ok, {_QTY_OK} AS qty_ok FROM it)
"""

DOC_CUSTOMERS_SQL = """
SELECT customer['customer_id'] AS customer_id, customer['name'] AS customer_name, customer['email'] AS customer_email
FROM order_docs
"""

DOC_ORDERS_SQL = "SELECT order_id, order_date, customer['customer_id'] AS customer_id FROM order_docs"

DOC_ORDER_ITEMS_SQL = _ITEMS + """
SELECT order_id, x['product_id'], x['product_name'], x['price'], x['quantity'] FROM it
"""

DOC_DISTINCT_CUSTOMERS_SQL = "SELECT DISTINCT * FROM (" + DOC_CUSTOMERS_SQL + ")"

DOC_CUSTOMER_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT (customer_name, customer_email)) AS n_variants, count(*) AS n_docs
FROM (""" + DOC_CUSTOMERS_SQL + """) WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT (customer_name, customer_email)) >= 2
"""

DOC_CUSTOMERS_MISSING_FROM_DIMENSION_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS n_orders
FROM (SELECT order_id, customer['customer_id'] AS customer_id FROM order_docs)
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT 'C' || CAST(customer_id AS VARCHAR) FROM customer_dim WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

ORDER_ITEM_COUNTS_SQL = "SELECT order_id, CAST(coalesce(len(items), 0) AS BIGINT) AS n_items FROM order_docs"

ORDER_DAILY_SALES_SQL = _ITEMS + r"""
, per_doc AS (
    SELECT d.rid, d.order_date,
           count(iv.rid) FILTER (WHERE price_ok AND qty_ok) AS good,
           count(iv.rid) FILTER (WHERE NOT (price_ok AND qty_ok)) AS bad,
           coalesce(sum(TRY_CAST(regexp_replace(x['price'], '^\s+|\s+$', '', 'g') AS DOUBLE)
                        * TRY_CAST(regexp_replace(x['quantity'], '^\s+|\s+$', '', 'g') AS BIGINT))
                    FILTER (WHERE price_ok AND qty_ok), 0) AS value
    FROM d LEFT JOIN iv ON d.rid = iv.rid GROUP BY d.rid, d.order_date
)
SELECT order_date, count(*) AS n_orders, CAST(sum(good) AS BIGINT) AS n_items, sum(value) AS revenue,
       CAST(sum(bad) AS BIGINT) AS n_bad_items
FROM per_doc GROUP BY order_date
"""

TOP_PRODUCT_PER_MONTH_SQL = _ITEMS + r"""
, totals AS (
    SELECT substr(order_date, 1, 7) AS month, x['product_id'] AS product_id,
           sum(TRY_CAST(regexp_replace(x['quantity'], '^\s+|\s+$', '', 'g') AS BIGINT)) AS total_quantity
    FROM iv WHERE """ + _ISO_OK.format("order_date") + """ AND x['product_id'] IS NOT NULL AND qty_ok
    GROUP BY 1, 2
)
SELECT month, product_id, CAST(total_quantity AS BIGINT) FROM totals
QUALIFY row_number() OVER (PARTITION BY month ORDER BY total_quantity DESC, product_id) = 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS n_orders,
       min(order_date) FILTER (WHERE """ + _ISO_OK.format("order_date") + """) AS first_order_date,
       max(order_date) FILTER (WHERE """ + _ISO_OK.format("order_date") + """) AS last_order_date
FROM (SELECT order_id, order_date, customer['customer_id'] AS customer_id FROM order_docs)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ORDERS_BY_CURRENT_CITY_SQL = """
WITH pairs AS (SELECT DISTINCT order_id, customer['customer_id'] AS customer_id FROM order_docs),
open_rows AS (SELECT DISTINCT 'C' || CAST(customer_id AS VARCHAR) AS customer_id, city FROM customer_dim
              WHERE is_current = 'Y' AND customer_id IS NOT NULL)
SELECT city, count(*) AS n_orders FROM (
    SELECT DISTINCT p.order_id, o.city FROM pairs p LEFT JOIN open_rows o ON p.customer_id = o.customer_id
) GROUP BY city
"""

ITEM_FIELD_QUALITY_SQL = _ITEMS + """
SELECT order_id, CAST(item_no AS INTEGER) AS item_no,
       CASE WHEN x IS NULL THEN 'null_item' WHEN x['product_id'] IS NULL THEN 'no_product_id'
            WHEN NOT price_ok THEN 'bad_price' WHEN NOT qty_ok THEN 'bad_quantity' END AS problem
FROM iv WHERE x IS NULL OR x['product_id'] IS NULL OR NOT price_ok OR NOT qty_ok
"""

ORDER_DOCS_NORMALIZE_SQL = """
SELECT 'customers' AS table_name, count(*) AS n_rows FROM order_docs
UNION ALL SELECT 'orders', count(*) FROM order_docs
UNION ALL SELECT 'order_items', CAST(coalesce(sum(len(items)), 0) AS BIGINT) FROM order_docs
"""

_FEED = """
WITH ok AS (
    SELECT * FROM order_feed
    WHERE CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT'
                THEN coalesce(json_type(line -> '$.order_id') = 'VARCHAR', false) ELSE false END
)
"""

ORDER_FEED_INGEST_SQL = _FEED + """
SELECT file_name, exported_at, line_no, line ->> '$.order_id' AS order_id, line ->> '$.order_date' AS order_date,
       CAST(json_array_length(line -> '$.items') AS BIGINT) AS n_items
FROM ok
"""

ORDER_DOCS_UPSERT_SQL = _FEED + """
, images AS (
    SELECT order_id, 0 AS prio, NULL::TIMESTAMP AS exported, NULL::BIGINT AS ln, 'docs' AS source, order_date,
           customer['customer_id'] AS customer_id, CAST(coalesce(len(items), 0) AS BIGINT) AS n_items
    FROM order_docs
    UNION ALL
    SELECT line ->> '$.order_id', 1, exported_at, line_no, 'feed', line ->> '$.order_date',
           CASE WHEN json_type(line -> '$.customer') = 'OBJECT' THEN line -> '$.customer' ->> '$.customer_id' END,
           CAST(CASE WHEN json_type(line -> '$.items') = 'ARRAY' THEN json_array_length(line -> '$.items') ELSE 0 END AS BIGINT)
    FROM ok
)
SELECT order_id, source, order_date, customer_id, n_items FROM images
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY prio DESC, exported DESC NULLS LAST, ln DESC NULLS LAST,
                           order_date DESC NULLS LAST, customer_id DESC NULLS LAST, n_items DESC) = 1
"""

ORDER_FEED_REJECTIONS_SQL = """
SELECT file_name, reason, count(*) AS n_lines FROM (
    SELECT file_name,
           CASE WHEN line IS NULL OR trim(line) = '' THEN 'empty'
                WHEN NOT json_valid(line) THEN 'invalid_json'
                WHEN json_type(line) <> 'OBJECT' THEN 'not_an_object'
                WHEN json_type(line -> '$.order_id') IS NULL OR json_type(line -> '$.order_id') = 'NULL' THEN 'no_order_id'
                WHEN json_type(line -> '$.order_id') <> 'VARCHAR' THEN 'order_id_not_text' END AS reason
    FROM order_feed
) WHERE reason IS NOT NULL
GROUP BY file_name, reason
"""
