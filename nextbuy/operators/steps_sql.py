"""Reference SQL (DuckDB) for time steps and the sparse panel, with the study's defaults."""

from nextbuy.operators.labels_sql import COHORT_CTE

STEPS_CTE = f"""{COHORT_CTE},
calendar AS (
  SELECT day, CAST(floor((row_number() OVER (ORDER BY day) - 1) / 5) + 1 AS INTEGER) AS step
  FROM (SELECT DISTINCT date_order_day AS day FROM cohort_history)),
stepped AS (
  SELECT h.*, c.step FROM cohort_history h JOIN calendar c ON h.date_order_day = c.day),
panel AS (
  SELECT customer_id, step,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue,
         count(DISTINCT date_order_day) AS frequency,
         CAST(sum(CASE WHEN amount > 0 THEN coalesce(qty, 0) END) AS BIGINT) AS qty,
         min(date_order_day) AS first_day
  FROM stepped GROUP BY customer_id, step),
national AS (
  SELECT CAST(strptime(date_report, '%-m/%-d/%Y') AS DATE) AS date_report, confirmed, active, recovered
  FROM national_cases)
"""

STEP_CALENDAR = f"WITH {STEPS_CTE} SELECT day, step FROM calendar"
ASSIGN_STEPS = f"WITH {STEPS_CTE} SELECT * FROM stepped"
STEP_REVENUE = f"WITH {STEPS_CTE} SELECT customer_id, step, revenue FROM panel"
STEP_FREQUENCY = f"WITH {STEPS_CTE} SELECT customer_id, step, frequency FROM panel"
STEP_QUANTITY = f"WITH {STEPS_CTE} SELECT customer_id, step, qty FROM panel"
STEP_MEASURES = f"WITH {STEPS_CTE} SELECT customer_id, step, revenue, frequency, qty FROM panel"
STEP_COVARIATES = f"""WITH {STEPS_CTE}
SELECT p.customer_id, p.step, p.first_day, n.confirmed, n.active, n.recovered
FROM panel p LEFT JOIN national n ON n.date_report = p.first_day"""

CUSTOMER_OVERVIEW = f"""WITH {STEPS_CTE}
SELECT c.customer_id, c.lines, coalesce(h.history_lines, 0) AS history_lines, coalesce(p.cells, 0) AS cells, p.revenue, l.next_pur_day
FROM (SELECT customer_id, count(*) AS lines FROM clean GROUP BY ALL) c
LEFT JOIN (SELECT customer_id, count(*) AS history_lines FROM split WHERE period = 'history' GROUP BY ALL) h USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS cells, CAST(sum(revenue) AS BIGINT) AS revenue FROM panel GROUP BY ALL) p USING (customer_id)
LEFT JOIN labels l USING (customer_id)"""
