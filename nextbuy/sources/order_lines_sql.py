"""Reference SQL (DuckDB dialect) for the order-line readers.

Tables are registered as views under their own names (order_lines,
national_cases, world_cases). Each constant is a complete query; the tests
compare it with the Spark job on the same tables.
"""

# Usable lines in canonical form: a customer and a real 'yyyy-MM-dd HH:mm:ss' time.
USABLE_LINES = """
SELECT partner_id AS customer_id, seito_outlet_id AS store_id, order_id,
       t AS date_order, CAST(t AS DATE) AS date_order_day,
       abs(quantity) AS qty, rev AS amount
FROM (SELECT *, CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
                     THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS t
      FROM order_lines)
WHERE partner_id IS NOT NULL AND t IS NOT NULL
"""

LOAD_ORDER_LINES = USABLE_LINES

ORDER_LINE_REJECTS = """
SELECT partner_id, seito_outlet_id, order_id, date, quantity, rev, reason FROM (
  SELECT *, CASE WHEN partner_id IS NULL THEN 'null_partner'
                 WHEN date IS NULL THEN 'null_date'
                 WHEN NOT regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
                      OR try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date' END AS reason
  FROM order_lines)
WHERE reason IS NOT NULL
"""

LOAD_NATIONAL_CASES = """
SELECT CAST(strptime(date_report, '%-m/%-d/%Y') AS DATE) AS date_report, confirmed, active, recovered
FROM national_cases
"""

LOAD_WORLD_CASES = """
SELECT CAST(strptime(date_report, '%-m/%-d/%Y') AS DATE) AS date_report, confirmed
FROM world_cases
"""
