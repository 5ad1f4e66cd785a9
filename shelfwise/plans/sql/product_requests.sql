-- Detail requests per distinct index item and one SKU request per usable detail.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL),
ix AS (SELECT body FROM r WHERE site = 'apparel' AND kind = 'index' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.pagination'), 'NULL') <> 'NULL'),
items AS (SELECT unnest(json_extract(body, '$.result.items[*]')) AS x FROM ix)
SELECT DISTINCT 'detail' AS kind, x->>'productId' AS item_code, x->>'priceGroup' AS price_group,
       CAST(NULL AS BIGINT) AS detail_seq
FROM items WHERE x->>'productId' IS NOT NULL
UNION ALL
SELECT 'sku', meta['item_code'], meta['price_group'], seq FROM d
