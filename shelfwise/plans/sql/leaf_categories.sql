-- Active childless categories strictly below each active level-1 root, active all the way up.
WITH RECURSIVE walk(category_id, depth, ancestor_id, path, all_active) AS (
  SELECT id, 0, id, [id], deactivated IS FALSE FROM catalog_category
  UNION ALL
  SELECT w.category_id, w.depth + 1, c.parent_id, list_append(w.path, c.parent_id),
         w.all_active AND coalesce((SELECT p.deactivated IS FALSE FROM catalog_category p
                                    WHERE p.id = c.parent_id LIMIT 1), FALSE)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
),
roots AS (SELECT id FROM catalog_category WHERE level = 1 AND deactivated IS FALSE),
below AS (
  -- all_active at the root's depth covers the leaf, every node between, and the root itself.
  SELECT w.ancestor_id AS root_id, w.category_id AS id
  FROM walk w JOIN roots r ON r.id = w.ancestor_id
  WHERE w.depth > 0 AND w.all_active
)
SELECT DISTINCT root_id, id FROM below
WHERE id NOT IN (SELECT parent_id FROM catalog_category WHERE parent_id IS NOT NULL)
