"""Reference SQL (DuckDB) for evaluation, scored with the rhythm baseline predictor."""

from nextbuy.operators.labels_sql import COHORT_CTE

_BAND = """CASE WHEN {x} < 0 THEN 4 WHEN {x} <= 15 THEN 5 WHEN {x} <= 30 THEN 4
               WHEN {x} <= 60 THEN 3 WHEN {x} <= 90 THEN 2 WHEN {x} > 90 THEN 1 END"""

SCORED_CTE = f"""{COHORT_CTE},
baseline AS (
  SELECT customer_id,
         CAST(CASE WHEN count(DISTINCT date_order_day) >= 2
                   THEN date_diff('day', min(date_order_day), max(date_order_day))
                        / (count(DISTINCT date_order_day) - 1)
                   ELSE date_diff('day', min(date_order_day), DATE '2020-03-01') END AS DOUBLE) AS y_pred
  FROM cohort_history GROUP BY customer_id),
scored AS (
  SELECT c.customer_id, c.next_pur_day, b.y_pred
  FROM cohort c LEFT JOIN baseline b USING (customer_id)),
hits AS (
  SELECT *, CASE WHEN next_pur_day > 90 THEN CAST(coalesce(y_pred > 90, false) AS INTEGER)
                 ELSE CAST(coalesce(abs(y_pred - next_pur_day) <= 5, false) AS INTEGER) END AS hit,
         CAST({_BAND.format(x="next_pur_day")} AS INTEGER) AS next_pur_range,
         CAST({_BAND.format(x="y_pred")} AS INTEGER) AS pred_range
  FROM scored)
"""

BASELINE_PREDICTIONS = f"WITH {SCORED_CTE} SELECT * FROM baseline"
ALIGN_PREDICTIONS = f"WITH {SCORED_CTE} SELECT * FROM scored"
PREDICTION_ERRORS = f"""WITH {SCORED_CTE}
SELECT customer_id, next_pur_day, y_pred, abs(y_pred - next_pur_day) AS y_error,
       abs(y_pred - next_pur_day) / next_pur_day AS y_error_percent
FROM scored"""
PREDICTION_BANDS = f"WITH {SCORED_CTE} SELECT customer_id, next_pur_day, y_pred, next_pur_range, pred_range FROM hits"
TOLERANCE_HITS = f"WITH {SCORED_CTE} SELECT customer_id, next_pur_day, y_pred, hit FROM hits"
ROUNDED_HITS = f"""WITH {SCORED_CTE}
SELECT customer_id, next_pur_day, CAST(round_even(y_pred, 0) AS BIGINT) AS y_pred_round,
       CAST(coalesce(round_even(y_pred, 0) BETWEEN next_pur_day - 5 AND next_pur_day + 5, false) AS INTEGER) AS hit
FROM scored"""
BAND_REPORT = f"""WITH {SCORED_CTE}
SELECT next_pur_range, CAST(sum(hit) AS BIGINT) AS hits, count(*) AS support, sum(hit) / count(*) AS hit_rate
FROM hits WHERE next_pur_day IS NOT NULL GROUP BY next_pur_range"""
WRITE_BAND_REPORT = BAND_REPORT
BAND_REPORT_BY_STORE = f"""WITH {SCORED_CTE},
outlets AS (
  SELECT customer_id, store_id FROM (
    SELECT customer_id, nullif(trim(split_part(upper(store_id), '|', 1)), '') AS store_id,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY date_order DESC, nullif(trim(split_part(upper(store_id), '|', 1)), '') ASC NULLS FIRST) AS rn
    FROM cohort_history)
  WHERE rn = 1)
SELECT o.store_id, h.next_pur_range, CAST(sum(h.hit) AS BIGINT) AS hits, count(*) AS support,
       sum(h.hit) / count(*) AS hit_rate
FROM hits h LEFT JOIN outlets o USING (customer_id)
WHERE h.next_pur_day IS NOT NULL GROUP BY ALL"""
OVERALL_ACCURACY = f"""WITH {SCORED_CTE}
SELECT CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits, count(*) AS scored, sum(hit) / count(*) AS accuracy
FROM hits WHERE next_pur_day IS NOT NULL"""
CONFUSION_MATRIX = f"""WITH {SCORED_CTE},
b AS (SELECT next_pur_range AS band FROM hits WHERE pred_range IS NOT NULL AND next_pur_range IS NOT NULL
      UNION SELECT pred_range FROM hits WHERE pred_range IS NOT NULL AND next_pur_range IS NOT NULL),
cnt AS (SELECT next_pur_range AS true_band, pred_range AS pred_band, count(*) AS customers
        FROM hits WHERE pred_range IS NOT NULL AND next_pur_range IS NOT NULL GROUP BY ALL)
SELECT t.band AS true_band, p.band AS pred_band, coalesce(c.customers, 0) AS customers
FROM b t, b p LEFT JOIN cnt c ON c.true_band = t.band AND c.pred_band = p.band"""
REGRESSION_METRICS = f"""WITH {SCORED_CTE}
SELECT count(*) AS scored, avg(abs(y_pred - next_pur_day)) AS mae,
       avg((y_pred - next_pur_day) * (y_pred - next_pur_day)) AS mse
FROM scored WHERE next_pur_day IS NOT NULL AND y_pred IS NOT NULL"""
RANKED_PREDICTIONS = f"""WITH {SCORED_CTE}
SELECT row_number() OVER (ORDER BY next_pur_day, customer_id) - 1 AS rank, customer_id, next_pur_day,
       CAST(round_even(y_pred, 0) AS BIGINT) AS y_pred_round,
       next_pur_day - 5 AS lower, next_pur_day + 5 AS upper,
       CAST(coalesce(round_even(y_pred, 0) BETWEEN next_pur_day - 5 AND next_pur_day + 5, false) AS INTEGER) AS hit
FROM scored"""
OUTLET_RETURN_REPORT = f"""WITH {COHORT_CTE},
pairs AS (
  SELECT DISTINCT nullif(trim(split_part(upper(store_id), '|', 1)), '') AS outlet, customer_id
  FROM clean WHERE date_order_day > DATE '2019-05-01' AND date_order_day < DATE '2020-03-01')
SELECT outlet, count(*) AS customers, count(next_pur_day) AS returned,
       count(next_pur_day) / count(*) AS return_rate, avg(next_pur_day) AS mean_wait
FROM pairs LEFT JOIN labels USING (customer_id) GROUP BY outlet"""
