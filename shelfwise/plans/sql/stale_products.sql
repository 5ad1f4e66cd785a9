-- Stale marketplace products as of 2026-12-31 00:00:00 (cutoff 31 days earlier).
SELECT DISTINCT p.id
FROM catalog_product p
WHERE p.id LIKE 'market\_%' ESCAPE '\'
  AND p.is_active IS TRUE
  AND p.modified_at < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 31 DAY
  AND EXISTS (SELECT 1 FROM catalog_product_category pc
              JOIN catalog_category c ON c.id = pc.category_id
              WHERE pc.product_id = p.id AND c.deactivated IS FALSE)
