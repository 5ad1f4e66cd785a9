-- Subcategories from breadcrumbs, values from the latest detail naming each.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL)
SELECT 'apparel_' || (body->'result'->'breadcrumbs'->'subcategory'->>'id') AS id,
       body->'result'->'breadcrumbs'->'subcategory'->>'locale' AS name,
       'apparel_' || (body->'result'->'breadcrumbs'->'category'->>'id') AS parent_id,
       CAST(body->'result'->'breadcrumbs'->'subcategory'->>'level' AS INTEGER) AS level
FROM d WHERE (body->'result'->'breadcrumbs'->'subcategory'->>'id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY body->'result'->'breadcrumbs'->'subcategory'->>'id'
                           ORDER BY seq DESC) = 1
