"""Reference SQL (DuckDB) for the profiling operators."""

from nextbuy.sources.order_lines_sql import USABLE_LINES

PROFILE_DISTINCT = """
SELECT 'partner_id' AS column_name, count(DISTINCT partner_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'seito_outlet_id', count(DISTINCT seito_outlet_id) FROM order_lines
UNION ALL SELECT 'order_id', count(DISTINCT order_id) FROM order_lines
UNION ALL SELECT 'date', count(DISTINCT date) FROM order_lines
UNION ALL SELECT 'quantity', count(DISTINCT quantity) FROM order_lines
UNION ALL SELECT 'rev', count(DISTINCT rev) FROM order_lines
"""

DATE_RANGE = f"""
SELECT min(date_order_day) AS min_day, max(date_order_day) AS max_day, count(*) AS usable_lines
FROM ({USABLE_LINES})
"""

PREVIEW_ORDER_LINES = f"""
SELECT * FROM ({USABLE_LINES})
ORDER BY date_order, order_id NULLS FIRST, customer_id NULLS FIRST, qty NULLS FIRST,
         amount NULLS FIRST, store_id NULLS FIRST
LIMIT 5
"""

CUSTOMER_HISTORY = f"""
SELECT * FROM ({USABLE_LINES}) WHERE customer_id = 1000001 ORDER BY date_order DESC
"""

ENRICH_DAILY = f"""
SELECT l.*, n.confirmed, n.active, n.recovered
FROM ({USABLE_LINES}) l
LEFT JOIN (SELECT CAST(strptime(date_report, '%-m/%-d/%Y') AS DATE) AS d, confirmed, active, recovered
           FROM national_cases) n ON n.d = l.date_order_day
"""
