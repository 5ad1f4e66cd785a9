-- Recheck backlog: stale link rows, distinct stale products and pages of 100.
WITH links AS (
  SELECT pc.product_id
  FROM catalog_product_category pc
  JOIN catalog_product p ON p.id = pc.product_id
  WHERE pc.category_id IN (SELECT id FROM catalog_category WHERE deactivated IS FALSE)
    AND p.id LIKE 'market\_%' ESCAPE '\' AND p.is_active IS TRUE
    AND p.modified_at < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 31 DAY
)
SELECT count(*) AS link_rows, count(DISTINCT product_id) AS products,
       CAST(ceil(count(DISTINCT product_id) / 100.0) AS BIGINT) AS pages
FROM links
