-- Active apparel products: listed, withdrawn (all their indexed categories were crawled completely) or unchecked.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses WHERE site = 'apparel' AND kind = 'index' ORDER BY seq),
page AS (
  SELECT meta['category_id'] AS category_id, seq, body,
         CAST(body->'result'->'pagination'->>'offset' AS INTEGER) AS position,
         coalesce(CAST(body->'result'->'pagination'->>'total' AS INTEGER), 0) AS total
  FROM r WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.result.items'), 'NULL') <> 'NULL'
    AND coalesce(json_type(body, '$.result.pagination'), 'NULL') <> 'NULL'
),
opening AS (
  SELECT category_id, seq, total FROM page WHERE position = 0
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY seq DESC) = 1
),
crawl AS (SELECT p.category_id, p.position, p.body FROM page p JOIN opening o ON o.category_id = p.category_id AND p.seq >= o.seq),
listed AS (SELECT DISTINCT 'apparel_' || (unnest(json_extract(body, '$.result.items[*]'))->>'productId') AS id FROM crawl),
missing AS (
  SELECT category_id, unnest(range(36, greatest(total, 36), 36)) AS position FROM opening
  EXCEPT SELECT category_id, position FROM crawl
),
indexed AS (
  SELECT DISTINCT meta['category_id'] AS category_id,
         meta['category_id'] IN (SELECT category_id FROM opening)
         AND meta['category_id'] NOT IN (SELECT category_id FROM missing) AS complete
  FROM r WHERE meta['category_id'] IS NOT NULL
),
checked AS (
  SELECT l.product_id, bool_and(i.complete) AS complete
  FROM catalog_product_category l JOIN indexed i ON i.category_id = l.category_id GROUP BY l.product_id
)
SELECT p.id AS product_id,
       CASE WHEN p.id IN (SELECT id FROM listed WHERE id IS NOT NULL) THEN 'listed'
            WHEN c.complete THEN 'withdrawn' ELSE 'unchecked' END AS outcome
FROM catalog_product p LEFT JOIN checked c ON c.product_id = p.id
WHERE starts_with(p.id, 'apparel_') AND p.is_active
