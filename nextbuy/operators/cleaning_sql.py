"""Reference SQL (DuckDB) for the cleaning operators, with the study's default thresholds."""

from nextbuy.sources.order_lines_sql import USABLE_LINES

# Per-customer profile with the five rule flags, over all usable lines.
_PROFILE = f"""
lines AS ({USABLE_LINES}),
prof AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT date_order_day) AS days,
         count(DISTINCT order_id) / count(DISTINCT date_order_day) AS rate, max(qty) AS max_line_qty
  FROM lines GROUP BY customer_id),
dayq AS (
  SELECT customer_id, date_order_day AS day, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty_total
  FROM lines GROUP BY ALL),
flags AS (
  SELECT p.customer_id,
         p.days < 2 AS single_day,
         p.rate > 1.5 AND p.days > 30 AS sustained_heavy,
         p.rate > 1.9 AS high_order_rate,
         coalesce(p.max_line_qty > 25, false) AS bulk_line,
         EXISTS (SELECT 1 FROM dayq d WHERE d.customer_id = p.customer_id AND d.qty_total > 25) AS bulk_day
  FROM prof p)
"""

CUSTOMER_ACTIVITY = f"WITH {_PROFILE} SELECT customer_id, orders, days, CAST(rate AS DOUBLE) AS rate FROM prof"

DAILY_QUANTITY = f"WITH {_PROFILE} SELECT customer_id, day, qty_total FROM dayq"

FLAG_SINGLE_DAY = f"WITH {_PROFILE} SELECT customer_id FROM flags WHERE single_day"
FLAG_SUSTAINED_HEAVY = f"WITH {_PROFILE} SELECT customer_id FROM flags WHERE sustained_heavy"
FLAG_HIGH_ORDER_RATE = f"WITH {_PROFILE} SELECT customer_id FROM flags WHERE high_order_rate"
FLAG_BULK_LINE = f"WITH {_PROFILE} SELECT customer_id FROM flags WHERE bulk_line"
FLAG_BULK_DAY = f"WITH {_PROFILE} SELECT customer_id FROM flags WHERE bulk_day"

# Shared by the later stages: usable lines of customers flagged by no rule.
CLEAN_LINES_CTE = f"""{_PROFILE},
clean AS (
  SELECT l.* FROM lines l
  WHERE l.customer_id IN (SELECT customer_id FROM flags
                          WHERE NOT (single_day OR sustained_heavy OR high_order_rate OR bulk_line OR bulk_day)))
"""

CLEAN_ORDER_LINES = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

CLEANING_FUNNEL = f"""
WITH {_PROFILE},
f AS (SELECT single_day AS s1, sustained_heavy AS s2, high_order_rate AS s3, bulk_line AS s4, bulk_day AS s5 FROM flags)
SELECT 1 AS step, 'single_day' AS rule, count(*) FILTER (s1) AS flagged, count(*) FILTER (s1) AS newly_removed,
       count(*) FILTER (NOT s1) AS remaining FROM f
UNION ALL
SELECT 2, 'sustained_heavy', count(*) FILTER (NOT s1 AND s2), count(*) FILTER (NOT s1 AND s2),
       count(*) FILTER (NOT s1 AND NOT s2) FROM f
UNION ALL
SELECT 3, 'high_order_rate', count(*) FILTER (NOT s1 AND s3), count(*) FILTER (NOT s1 AND NOT s2 AND s3),
       count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3) FROM f
UNION ALL
SELECT 4, 'bulk_line', count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3 AND s4),
       count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3 AND s4),
       count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3 AND NOT s4) FROM f
UNION ALL
SELECT 5, 'bulk_day', count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3 AND NOT s4 AND s5),
       count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3 AND NOT s4 AND s5),
       count(*) FILTER (NOT s1 AND NOT s2 AND NOT s3 AND NOT s4 AND NOT s5) FROM f
"""
