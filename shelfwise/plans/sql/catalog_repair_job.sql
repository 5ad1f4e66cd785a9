-- Keys whose number of stored rows changes when repeats and orphans go and lost ancestor links return.
WITH RECURSIVE walk(category_id, ancestor_id, path) AS (
  SELECT id, id, [id] FROM catalog_category
  UNION ALL
  SELECT w.category_id, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
),
offer AS (SELECT * FROM catalog_offer WHERE product_id IN (SELECT id FROM catalog_product)),
link AS (SELECT * FROM catalog_product_category WHERE product_id IN (SELECT id FROM catalog_product)),
was AS (
  SELECT 'catalog_category' AS table_name, id AS row_key FROM catalog_category
  UNION ALL SELECT 'catalog_product', id FROM catalog_product
  UNION ALL SELECT 'catalog_offer', id FROM catalog_offer
  UNION ALL SELECT 'catalog_product_image', product_id || '|' || url FROM catalog_product_image
  UNION ALL SELECT 'catalog_product_category', product_id || '|' || category_id FROM catalog_product_category
  UNION ALL SELECT 'catalog_offer_tag', productinventory_id || '|' || tag_id FROM catalog_offer_tag
  UNION ALL SELECT 'pending_tag_links', productinventory_id || '|' || tag_id FROM pending_tag_links
),
now AS (
  SELECT 'catalog_category' AS table_name, id AS row_key FROM catalog_category
  UNION SELECT 'catalog_product', id FROM catalog_product
  UNION SELECT 'catalog_offer', id FROM offer
  UNION SELECT 'catalog_product_image', product_id || '|' || url FROM catalog_product_image
        WHERE product_id IN (SELECT id FROM catalog_product)
  UNION SELECT 'catalog_product_category', product_id || '|' || category_id FROM link
  UNION SELECT 'catalog_product_category', product_id || '|' || ancestor_id
        FROM link JOIN walk USING (category_id) WHERE starts_with(product_id, 'market_')
  UNION SELECT 'catalog_offer_tag', productinventory_id || '|' || tag_id FROM catalog_offer_tag
        WHERE productinventory_id IN (SELECT id FROM offer)
  UNION SELECT 'pending_tag_links', productinventory_id || '|' || tag_id FROM pending_tag_links
        WHERE productinventory_id IN (SELECT id FROM offer)
),
counted AS (
  SELECT table_name, row_key, sum(n)::BIGINT AS rows_before, sum(m)::BIGINT AS rows_after
  FROM (SELECT *, 1 AS n, 0 AS m FROM was UNION ALL SELECT *, 0, 1 FROM now) GROUP BY ALL
)
SELECT * FROM counted WHERE rows_before <> rows_after
