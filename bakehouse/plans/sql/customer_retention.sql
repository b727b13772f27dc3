WITH billed AS (
  SELECT customer_id, date_trunc('month', sale_date)::DATE AS bought, total
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS n FROM purchases)
  WHERE n = 1 AND upper(trim(status, E' \t\n\r\f\v')) = 'FATURADO' AND total IS NOT NULL
    AND customer_id IS NOT NULL AND sale_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(bought) AS cohort_month FROM billed GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, bought)::INT AS months_later, cohort_customers,
  count(DISTINCT customer_id) AS active_customers,
  count(DISTINCT customer_id) / cohort_customers AS retention, sum(total) AS revenue
FROM billed JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, bought, cohort_customers
