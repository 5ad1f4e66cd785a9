-- Distinct active products per active category (with all below it) and tag of their offers.
WITH RECURSIVE walk(category_id, ancestor_id, path) AS (
  SELECT id, id, [id] FROM catalog_category
  UNION ALL
  SELECT w.category_id, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
)
SELECT k.id AS category_id, t.id AS tag_id, t.group_id, t.name AS tag_name,
       count(DISTINCT p.id) AS products
FROM catalog_product p
JOIN (SELECT DISTINCT product_id, ancestor_id FROM catalog_product_category JOIN walk USING (category_id)) w
  ON w.product_id = p.id
JOIN catalog_category k ON k.id = w.ancestor_id AND k.deactivated = false
JOIN (SELECT DISTINCT f.product_id, l.tag_id FROM catalog_offer f
      JOIN catalog_offer_tag l ON l.productinventory_id = f.id) f ON f.product_id = p.id
JOIN catalog_tag t ON t.id = f.tag_id AND t.group_id IS NOT NULL
WHERE p.is_active
GROUP BY ALL
