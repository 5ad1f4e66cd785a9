-- Categories whose parent chain comes back to themselves, with the cycle length.
WITH RECURSIVE walk(start_id, steps, cur, path, back) AS (
  SELECT id, 0, id, [id], FALSE FROM catalog_category
  UNION ALL
  SELECT w.start_id, w.steps + 1, c.parent_id, list_append(w.path, c.parent_id),
         c.parent_id = w.start_id
  FROM walk w JOIN catalog_category c ON c.id = w.cur
  WHERE NOT w.back AND c.parent_id IS NOT NULL
    AND (c.parent_id = w.start_id OR NOT list_contains(w.path, c.parent_id))
)
SELECT start_id AS id, CAST(min(steps) AS INTEGER) AS cycle_length
FROM walk WHERE back GROUP BY start_id
