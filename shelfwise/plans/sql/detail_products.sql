-- One product per apparel detail product id, from its highest-seq detail.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL)
SELECT 'apparel_' || meta['item_code'] AS id, body->'result'->>'name' AS name,
       body->'result'->>'longDescription' AS description,
       coalesce(CAST(body->'result'->'rating'->>'average' AS DOUBLE), 0.0) AS site_avg_rating,
       coalesce(CAST(body->'result'->'rating'->>'count' AS BIGINT), 0) AS site_reviews_count,
       'apparel' AS shop_code, 'https://apparel.example' AS shop_url,
       CAST(NULL AS VARCHAR) AS catch_copy, TRUE AS can_choose_tags
FROM d QUALIFY row_number() OVER (PARTITION BY meta['item_code'] ORDER BY seq DESC) = 1
