-- One recheck request per stale marketplace product, by native item code.
WITH stale AS (
  SELECT DISTINCT p.id
  FROM catalog_product p
  JOIN catalog_product_category pc ON pc.product_id = p.id
  JOIN catalog_category c ON c.id = pc.category_id AND c.deactivated IS FALSE
  WHERE p.id LIKE 'market\_%' ESCAPE '\' AND p.is_active IS TRUE
    AND p.modified_at < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 31 DAY
)
SELECT 'market' AS site, 'recheck' AS kind, id AS product_id, substr(id, 8) AS item_code
FROM stale
