WITH first_cur AS (
  SELECT * FROM purchases WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1
),
first_dates AS (
  SELECT row_number() OVER (ORDER BY sale_date) AS date_key, sale_date AS full_date
  FROM (SELECT DISTINCT sale_date FROM first_cur WHERE sale_date IS NOT NULL)
),
all_cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1),
new_dates AS (
  SELECT (SELECT coalesce(max(date_key), 0) FROM first_dates) + row_number() OVER (ORDER BY sale_date) AS date_key, sale_date AS full_date
  FROM (SELECT DISTINCT sale_date FROM all_cur WHERE sale_date IS NOT NULL AND sale_date NOT IN (SELECT full_date FROM first_dates))
),
d AS (SELECT * FROM first_dates UNION ALL SELECT * FROM new_dates)
SELECT date_key, full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
  CAST(year(full_date) AS INTEGER) AS year, strftime(full_date, '%B') AS month_name, strftime(full_date, '%A') AS weekday_name,
  CAST(quarter(full_date) AS INTEGER) AS quarter
FROM d
