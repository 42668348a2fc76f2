"""Reference SQL (DuckDB) for the time split, labels and cadence, with the study's defaults."""

from nextbuy.operators.cleaning_sql import CLEAN_LINES_CTE

# Clean lines tagged by period, then labels and the final cohort.
COHORT_CTE = f"""{CLEAN_LINES_CTE},
split AS (
  SELECT *, CASE WHEN date_order_day > DATE '2019-05-01' AND date_order_day < DATE '2020-03-01' THEN 'history'
                 WHEN date_order_day >= DATE '2020-03-01' THEN 'future' END AS period
  FROM clean),
bounds AS (
  SELECT customer_id, max(date_order_day) FILTER (period = 'history') AS last_day,
         min(date_order_day) FILTER (period = 'future') AS next_day
  FROM split WHERE period IS NOT NULL GROUP BY customer_id
  HAVING max(date_order_day) FILTER (period = 'history') IS NOT NULL),
labels AS (SELECT *, CAST(date_diff('day', last_day, next_day) AS INTEGER) AS next_pur_day FROM bounds),
labelled AS (SELECT * FROM labels WHERE next_pur_day IS NOT NULL),
weeks AS (
  SELECT DISTINCT customer_id,
         CAST((year(date_order_day) - (SELECT min(year(date_order_day)) FROM clean)) * 52
              + weekofyear(date_order_day) AS INTEGER) AS week_index
  FROM clean),
gaps AS (
  SELECT customer_id, week_index,
         CAST(week_index - lag(week_index) OVER (PARTITION BY customer_id ORDER BY week_index) AS INTEGER) AS gap
  FROM weeks),
cadence AS (
  SELECT customer_id, count(DISTINCT week_index) AS active_weeks, stddev_samp(gap) AS gap_std
  FROM gaps GROUP BY customer_id),
periodic AS (
  SELECT customer_id FROM cadence
  WHERE active_weeks >= 4 AND gap_std <= 1e-9 AND customer_id IN (SELECT customer_id FROM labelled)),
cohort AS (SELECT * FROM labelled WHERE customer_id NOT IN (SELECT customer_id FROM periodic)),
cohort_history AS (
  SELECT customer_id, store_id, order_id, date_order, date_order_day, qty, amount FROM split
  WHERE period = 'history' AND customer_id IN (SELECT customer_id FROM cohort))
"""

SPLIT_BY_CUTOFF = f"WITH {COHORT_CTE} SELECT * FROM split WHERE period IS NOT NULL"
HISTORY_CUSTOMERS = f"WITH {COHORT_CTE} SELECT DISTINCT customer_id FROM split WHERE period = 'history'"
PURCHASE_BOUNDS = f"WITH {COHORT_CTE} SELECT customer_id, last_day, next_day FROM bounds"
NEXT_PURCHASE_LABELS = f"WITH {COHORT_CTE} SELECT * FROM labels"
LABELLED_CUSTOMERS = f"WITH {COHORT_CTE} SELECT * FROM labelled"
CHURN_LABELS = f"""WITH {COHORT_CTE}
SELECT customer_id, last_day,
       CAST(date_diff('day', last_day, (SELECT max(date_order_day) FROM lines)) AS INTEGER) AS censored_days
FROM labels WHERE next_pur_day IS NULL"""
LABEL_HISTOGRAM = f"""WITH {COHORT_CTE}
SELECT CAST(floor(next_pur_day / 5) * 5 AS INTEGER) AS bin_start,
       CAST(floor(next_pur_day / 5) * 5 + 4 AS INTEGER) AS bin_end, count(*) AS customers
FROM labelled GROUP BY ALL"""
ACTIVE_WEEKS = f"WITH {COHORT_CTE} SELECT * FROM weeks"
WEEK_GAPS = f"WITH {COHORT_CTE} SELECT * FROM gaps"
CADENCE_STATS = f"WITH {COHORT_CTE} SELECT * FROM cadence"
FLAG_PERIODIC = f"WITH {COHORT_CTE} SELECT * FROM periodic"
BUILD_COHORT = f"WITH {COHORT_CTE} SELECT * FROM cohort"
COHORT_HISTORY = f"WITH {COHORT_CTE} SELECT * FROM cohort_history"

MONTHLY_RETENTION = f"""WITH {COHORT_CTE},
months AS (SELECT DISTINCT customer_id, date_trunc('month', date_order_day) AS month FROM lines),
firsts AS (SELECT customer_id, min(month) AS first_month FROM months GROUP BY ALL)
SELECT CAST(first_month AS DATE) AS first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later,
       (SELECT count(*) FROM firsts x WHERE x.first_month = f.first_month) AS customers, count(*) AS active,
       count(*) / (SELECT count(*) FROM firsts x WHERE x.first_month = f.first_month) AS share
FROM months JOIN firsts f USING (customer_id) GROUP BY first_month, month"""
