SELECT product_id, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM (SELECT DISTINCT ON (item_id) * FROM purchase_lines)
GROUP BY 1
