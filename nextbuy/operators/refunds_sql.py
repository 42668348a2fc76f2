"""Reference SQL (DuckDB) for refunds: every refund is compared with all purchases of its customer."""

from nextbuy.sources.order_lines_sql import USABLE_LINES

REFUND_SOURCES = f"""WITH lines AS ({USABLE_LINES}),
refunds AS (SELECT *, row_number() OVER () AS id FROM lines WHERE amount < 0),
pairs AS (
  SELECT r.id, p.order_id, p.date_order, row_number() OVER (PARTITION BY r.id ORDER BY p.date_order DESC, p.order_id) AS place
  FROM refunds r JOIN lines p ON p.customer_id = r.customer_id AND p.amount > 0 AND p.date_order < r.date_order
   AND p.qty > 0 AND r.qty > 0 AND CAST(p.amount AS HUGEINT) * r.qty = CAST(-r.amount AS HUGEINT) * p.qty)
SELECT r.customer_id, r.order_id, r.date_order, r.amount, b.order_id AS bought_order_id, b.date_order AS bought_at,
       CAST(date_diff('day', CAST(b.date_order AS DATE), r.date_order_day) AS INTEGER) AS days_kept
FROM refunds r LEFT JOIN pairs b ON b.id = r.id AND b.place = 1"""
