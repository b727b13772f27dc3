WITH cur AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at DESC) = 1), dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month, CAST(year(full_date) AS INTEGER) AS year,
    strftime(full_date, '%B') AS month_name, strftime(full_date, '%A') AS weekday_name, CAST(quarter(full_date) AS INTEGER) AS quarter
  FROM (SELECT DISTINCT sale_date AS full_date FROM cur WHERE sale_date IS NOT NULL)
)
SELECT * FROM dim_date
