-- Day by day: the version of each sale in force when the day ends, and when it began.
WITH versions AS (
  SELECT DISTINCT sale_id, loaded_at, coalesce(total, 0) AS total,
         coalesce(regexp_replace(trim(upper(status), E' \t\n\r\f\x0B'), '\s+', ' ', 'g') = 'EM ABERTO', false) AS is_open
  FROM purchases
), periods AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY sale_id ORDER BY loaded_at) AS until FROM versions
), days AS (
  SELECT unnest(generate_series(date_trunc('day', min(loaded_at)), max(loaded_at), INTERVAL 1 DAY)) AS day FROM versions
), states AS (
  SELECT day, sale_id,
         bool_or(is_open AND loaded_at < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY)) AS open_after,
         bool_or(is_open AND loaded_at < day AND (until IS NULL OR until >= day)) AS open_before,
         sum(total) FILTER (is_open AND loaded_at < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY)) AS total
  FROM days JOIN periods ON is_open AND loaded_at < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day)
  GROUP BY day, sale_id
)
SELECT days.day::DATE AS day, count(*) FILTER (open_after) AS open_sales, coalesce(sum(states.total), 0)::DECIMAL(38, 2) AS open_total,
       count(*) FILTER (open_after AND NOT open_before) AS opened, count(*) FILTER (open_before AND NOT open_after) AS closed
FROM days LEFT JOIN states USING (day)
GROUP BY days.day
