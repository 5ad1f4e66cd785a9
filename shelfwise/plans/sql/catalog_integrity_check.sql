-- Dangling references and products without offers.
SELECT DISTINCT * FROM (
  SELECT 'catalog_offer' AS table_name, id AS row_key, 'missing_product' AS problem
  FROM catalog_offer WHERE product_id NOT IN (SELECT id FROM catalog_product)
  UNION ALL
  SELECT 'catalog_product_image', product_id || '|' || url, 'missing_product'
  FROM catalog_product_image WHERE product_id NOT IN (SELECT id FROM catalog_product)
  UNION ALL
  SELECT 'catalog_product_category', product_id || '|' || category_id, 'missing_product'
  FROM catalog_product_category WHERE product_id NOT IN (SELECT id FROM catalog_product)
  UNION ALL
  SELECT 'catalog_product_category', product_id || '|' || category_id, 'missing_category'
  FROM catalog_product_category WHERE category_id NOT IN (SELECT id FROM catalog_category)
  UNION ALL
  SELECT 'catalog_offer_tag', productinventory_id || '|' || tag_id, 'missing_offer'
  FROM catalog_offer_tag WHERE productinventory_id NOT IN (SELECT id FROM catalog_offer)
  UNION ALL
  SELECT 'catalog_offer_tag', productinventory_id || '|' || tag_id, 'missing_tag'
  FROM catalog_offer_tag WHERE tag_id NOT IN (SELECT id FROM catalog_tag)
  UNION ALL
  SELECT 'catalog_product', id, 'no_offer'
  FROM catalog_product WHERE id NOT IN (SELECT product_id FROM catalog_offer WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT 'catalog_category', id, 'missing_parent'
  FROM catalog_category WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM catalog_category)
  UNION ALL
  SELECT 'catalog_tag', id, 'missing_group'
  FROM catalog_tag WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM catalog_tag)
)
