-- Listing pages to request per market target: 1 to max(1, min(1, pageCount of latest page 1)).
WITH RECURSIVE r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
walk(category_id, depth, ancestor_id, path, all_active) AS (
  SELECT id, 0, id, [id], deactivated IS FALSE FROM catalog_category
  UNION ALL
  SELECT w.category_id, w.depth + 1, c.parent_id, list_append(w.path, c.parent_id),
         w.all_active AND coalesce((SELECT p.deactivated IS FALSE FROM catalog_category p
                                    WHERE p.id = c.parent_id LIMIT 1), FALSE)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
),
targets AS (
  SELECT DISTINCT w.category_id
  FROM walk w JOIN catalog_category r ON r.id = w.ancestor_id AND r.level = 1 AND r.deactivated IS FALSE
  WHERE w.depth > 0 AND w.all_active
    AND w.category_id NOT IN (SELECT parent_id FROM catalog_category WHERE parent_id IS NOT NULL)
),
firsts AS (
  SELECT meta['category_id'] AS category_id, CAST(body->>'pageCount' AS INTEGER) AS n FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.pageCount'), 'NULL') <> 'NULL' AND meta['page_num'] = '1'
  QUALIFY row_number() OVER (PARTITION BY meta['category_id'] ORDER BY seq DESC) = 1
)
SELECT t.category_id, CAST(unnest(range(1, greatest(1, least(1, coalesce(f.n, 1))) + 1)) AS INTEGER) AS page
FROM targets t LEFT JOIN firsts f ON f.category_id = t.category_id
WHERE starts_with(t.category_id, 'market_')
