-- Ancestor chain of every category, stopping at null or dangling parents and before repeats.
WITH RECURSIVE walk(category_id, depth, ancestor_id, path) AS (
  SELECT id, 0, id, [id] FROM catalog_category
  UNION ALL
  SELECT w.category_id, w.depth + 1, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
)
SELECT category_id, CAST(depth AS INTEGER) AS depth, ancestor_id FROM walk
