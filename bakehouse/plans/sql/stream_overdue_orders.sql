WITH versions AS (
  SELECT DISTINCT sale_id, loaded_at, customer_id, total,
    coalesce(lower(regexp_replace(regexp_replace(status, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = 'em aberto', false) AS is_open
  FROM purchases
), steps AS (
  SELECT *, lag(is_open) OVER (PARTITION BY sale_id ORDER BY loaded_at) AS was_open,
    min(CASE WHEN NOT is_open THEN loaded_at END) OVER (
      PARTITION BY sale_id ORDER BY loaded_at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
  FROM versions
)
SELECT sale_id, loaded_at AS opened_at, loaded_at + INTERVAL 720 HOUR AS alert_at, customer_id, total
FROM steps
WHERE is_open AND was_open IS NOT TRUE
  AND loaded_at + INTERVAL 720 HOUR <= (SELECT max(loaded_at) FROM purchases)
  AND (closed_at IS NULL OR closed_at >= loaded_at + INTERVAL 720 HOUR)
