-- Product table after upserting apparel detail rows (latest non-null value per column wins).
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL),
v AS (
  SELECT seq, 'apparel_' || meta['item_code'] AS id, body->'result'->>'name' AS name,
         body->'result'->>'longDescription' AS description,
         coalesce(CAST(body->'result'->'rating'->>'average' AS DOUBLE), 0.0) AS site_avg_rating,
         coalesce(CAST(body->'result'->'rating'->>'count' AS BIGINT), 0) AS site_reviews_count,
         fetched_at AS modified_at
  FROM d
),
l AS (
  SELECT id,
    arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(description, seq) FILTER (WHERE description IS NOT NULL) AS description,
    arg_max(site_avg_rating, seq) AS site_avg_rating,
    arg_max(site_reviews_count, seq) AS site_reviews_count,
    arg_max(modified_at, seq) AS modified_at
  FROM v GROUP BY id
)
SELECT coalesce(p.id, l.id) AS id, coalesce(l.name, p.name) AS name,
       coalesce(l.description, p.description) AS description,
       coalesce(l.site_avg_rating, p.site_avg_rating) AS site_avg_rating,
       coalesce(l.site_reviews_count, p.site_reviews_count) AS site_reviews_count,
       CASE WHEN l.id IS NULL THEN p.shop_code ELSE 'apparel' END AS shop_code,
       CASE WHEN l.id IS NULL THEN p.shop_url ELSE 'https://apparel.example' END AS shop_url,
       p.catch_copy AS catch_copy,
       CASE WHEN l.id IS NULL THEN p.can_choose_tags ELSE TRUE END AS can_choose_tags,
       CASE WHEN p.id IS NULL THEN TRUE ELSE p.is_active END AS is_active,
       coalesce(l.modified_at, p.modified_at) AS modified_at
FROM catalog_product p FULL OUTER JOIN l ON l.id = p.id
