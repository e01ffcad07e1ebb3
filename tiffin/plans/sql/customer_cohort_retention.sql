-- Monthly cohorts: customers active k months after their first month.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM fact_orders) f
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohort AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), cells AS (
  SELECT c.cohort_month,
         CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM active a JOIN cohort c USING (customer_id)
  GROUP BY 1, 2
)
SELECT cells.cohort_month, month_offset, active_customers, s.cohort_size
FROM cells JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1) s USING (cohort_month)
