WITH versions AS (
  SELECT DISTINCT ON (sale_id, loaded_at) *, upper(trim(status, E' \t\n\r\f\v')) AS key FROM purchases
),
months AS (
  SELECT DISTINCT date_trunc('month', sale_date)::DATE AS start FROM versions WHERE sale_date IS NOT NULL
),
closed AS (
  SELECT m.start, count(*) AS sales, sum(total) AS revenue
  FROM months m JOIN versions v
    ON date_trunc('month', v.sale_date) = m.start AND v.loaded_at < (m.start + INTERVAL 1 MONTH)::TIMESTAMPTZ
  WHERE v.key = 'FATURADO' AND total IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM versions w WHERE w.sale_id = v.sale_id AND w.loaded_at > v.loaded_at
      AND w.loaded_at < (m.start + INTERVAL 1 MONTH)::TIMESTAMPTZ)
  GROUP BY 1
),
latest AS (
  SELECT date_trunc('month', sale_date)::DATE AS start, count(*) AS sales, sum(total) AS revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) AS n FROM versions)
  WHERE n = 1 AND key = 'FATURADO' AND total IS NOT NULL AND sale_date IS NOT NULL
  GROUP BY 1
)
SELECT year(start)::INT AS year, month(start)::INT AS month,
  coalesce(c.sales, 0) AS closed_sales, coalesce(c.revenue, 0) AS closed_revenue,
  coalesce(l.sales, 0) AS current_sales, coalesce(l.revenue, 0) AS current_revenue,
  coalesce(l.revenue, 0) - coalesce(c.revenue, 0) AS change
FROM closed c FULL JOIN latest l USING (start)
