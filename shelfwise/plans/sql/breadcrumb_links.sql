-- Product-to-category links for every breadcrumb with an id.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL)
SELECT DISTINCT 'apparel_' || meta['item_code'] AS product_id, 'apparel_' || b AS category_id
FROM (SELECT meta, unnest(json_extract_string(body, '$.result.breadcrumbs.*.id')) AS b FROM d)
WHERE b IS NOT NULL
