WITH valid AS (
  SELECT sale_id, rating FROM reviews
  WHERE rating BETWEEN 1 AND 5 AND sale_id IN (SELECT sale_id FROM purchases)
),
contains AS (
  SELECT DISTINCT sale_id, product_id FROM purchase_lines
  WHERE product_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)
)
SELECT c.product_id, count(*) AS reviews, avg(v.rating) AS mean_rating
FROM valid v JOIN contains c ON c.sale_id = v.sale_id
GROUP BY 1
