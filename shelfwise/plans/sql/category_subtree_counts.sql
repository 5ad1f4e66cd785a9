-- Distinct products linked to each category or any category below it.
WITH RECURSIVE walk(category_id, ancestor_id, path) AS (
  SELECT id, id, [id] FROM catalog_category
  UNION ALL
  SELECT w.category_id, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
)
SELECT c.id AS category_id,
       CAST((SELECT count(DISTINCT pc.product_id) FROM catalog_product_category pc
             JOIN walk w ON w.category_id = pc.category_id
             WHERE w.ancestor_id = c.id) AS BIGINT) AS products
FROM (SELECT DISTINCT id FROM catalog_category) c
