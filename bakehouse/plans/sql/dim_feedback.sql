WITH feedback AS (
  SELECT row_number() OVER (ORDER BY sale_id NULLS FIRST, rating NULLS FIRST, comment NULLS FIRST) AS feedback_id, sale_id, rating, comment
  FROM reviews
)
SELECT feedback_id AS feedback_key, feedback_id, rating, comment FROM feedback
