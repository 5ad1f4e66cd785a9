-- Everything to fetch next, from both shops: unfetched genres, listing pages and index offsets of
-- the target categories, detail and SKU requests, and rechecks of stale products.
WITH RECURSIVE r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
ok AS (SELECT * FROM r WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'),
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
  FROM walk w JOIN catalog_category rt ON rt.id = w.ancestor_id AND rt.level = 1 AND rt.deactivated IS FALSE
  WHERE w.depth > 0 AND w.all_active
    AND w.category_id NOT IN (SELECT parent_id FROM catalog_category WHERE parent_id IS NOT NULL)
),
g AS (SELECT body FROM ok WHERE site = 'market' AND kind = 'genre'
       AND coalesce(json_type(body, '$.current'), 'NULL') <> 'NULL'),
fetched AS (SELECT DISTINCT body->'current'->>'genreId' AS genre_id FROM g),
named AS (SELECT unnest(json_extract(body, '$.children[*]'))->>'genreId' AS genre_id FROM g
          UNION SELECT '0'),
genres AS (SELECT 'market' AS site, 'genre' AS kind, genre_id AS request_key FROM named
           WHERE genre_id IS NOT NULL
             AND genre_id NOT IN (SELECT genre_id FROM fetched WHERE genre_id IS NOT NULL)),
first_pages AS (
  SELECT meta['category_id'] AS category_id, CAST(body->>'pageCount' AS INTEGER) AS n FROM ok
  WHERE site = 'market' AND kind = 'listing' AND meta['page_num'] = '1'
    AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.pageCount'), 'NULL') <> 'NULL'
  QUALIFY row_number() OVER (PARTITION BY meta['category_id'] ORDER BY seq DESC) = 1
),
pages AS (
  SELECT 'market' AS site, 'listing' AS kind, t.category_id || '#' || CAST(p.page AS VARCHAR) AS request_key
  FROM targets t LEFT JOIN first_pages f ON f.category_id = t.category_id,
       LATERAL (SELECT unnest(range(1, greatest(1, least(1, coalesce(f.n, 1))) + 1)) AS page) p
  WHERE starts_with(t.category_id, 'market_')
),
first_index AS (
  SELECT meta['category_id'] AS category_id, CAST(body->'result'->'pagination'->>'total' AS INTEGER) AS total
  FROM ok
  WHERE site = 'apparel' AND kind = 'index'
    AND coalesce(json_type(body, '$.result.items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.pagination'), 'NULL') <> 'NULL'
    AND CAST(body->'result'->'pagination'->>'offset' AS INTEGER) = 0
  QUALIFY row_number() OVER (PARTITION BY meta['category_id'] ORDER BY seq DESC) = 1
),
offsets AS (
  SELECT 'apparel' AS site, 'index' AS kind, t.category_id || '#' || CAST(o.off AS VARCHAR) AS request_key
  FROM targets t LEFT JOIN first_index f ON f.category_id = t.category_id,
       LATERAL (SELECT unnest(range(0, greatest(coalesce(f.total, 0), 1), 36)) AS off) o
  WHERE starts_with(t.category_id, 'apparel_')
),
ix AS (SELECT body FROM ok WHERE site = 'apparel' AND kind = 'index'
       AND coalesce(json_type(body, '$.result.items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.pagination'), 'NULL') <> 'NULL'),
items AS (SELECT unnest(json_extract(body, '$.result.items[*]')) AS x FROM ix),
details AS (SELECT 'apparel' AS site, 'detail' AS kind, (x->>'productId') || '#' || (x->>'priceGroup') AS request_key
            FROM items WHERE x->>'productId' IS NOT NULL),
d AS (SELECT seq FROM ok WHERE site = 'apparel' AND kind = 'detail'
       AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL'
       AND meta['item_code'] IS NOT NULL),
skus AS (SELECT 'apparel' AS site, 'sku' AS kind, CAST(seq AS VARCHAR) AS request_key FROM d),
stale AS (
  SELECT DISTINCT p.id
  FROM catalog_product p
  JOIN catalog_product_category pc ON pc.product_id = p.id
  JOIN catalog_category c ON c.id = pc.category_id AND c.deactivated IS FALSE
  WHERE p.id LIKE 'market\_%' ESCAPE '\' AND p.is_active IS TRUE
    AND p.modified_at < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 31 DAY
),
rechecks AS (SELECT 'market' AS site, 'recheck' AS kind, id AS request_key FROM stale)
SELECT DISTINCT site, kind, request_key FROM (
  SELECT * FROM genres UNION ALL SELECT * FROM pages UNION ALL SELECT * FROM offsets
  UNION ALL SELECT * FROM details UNION ALL SELECT * FROM skus UNION ALL SELECT * FROM rechecks)
WHERE request_key IS NOT NULL
