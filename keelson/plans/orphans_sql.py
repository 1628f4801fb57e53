"""Reference SQL (DuckDB dialect) for matching orphaned customers by e-mail."""

ORPHAN_CUSTOMER_MATCH_SQL = r"""
WITH named AS (
    SELECT order_id, customer['customer_id'] AS customer_id, lower(regexp_replace(customer['email'], '^\s+|\s+$', '', 'g')) AS email FROM order_docs
), orphans AS (
    SELECT customer_id, count(DISTINCT order_id) AS n_orders FROM named
    WHERE customer_id NOT IN (SELECT 'C' || CAST(customer_id AS VARCHAR) FROM customer_dim WHERE customer_id IS NOT NULL) GROUP BY customer_id
), candidates AS (
    SELECT DISTINCT n.customer_id, d.customer_id AS id
    FROM named n JOIN customer_dim d ON n.email = lower(regexp_replace(d.email, '^\s+|\s+$', '', 'g'))
    WHERE n.email <> '' AND d.customer_id IS NOT NULL
)
SELECT o.customer_id, n_orders, count(id) AS n_candidates, CASE WHEN count(id) = 1 THEN min(id) END AS matched_id
FROM orphans o LEFT JOIN candidates USING (customer_id) GROUP BY o.customer_id, n_orders
"""
