-- Descriptive tag groups and tags, each from its earliest occurrence.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL),
t AS (SELECT seq, unnest(json_extract(body, '$.result.tags[*]')) AS x,
             unnest(range(0, CAST(coalesce(json_array_length(body, '$.result.tags'), 0) AS BIGINT))) AS i
      FROM d),
rows AS (
  SELECT seq, i, 0 AS sub, 'apparel_' || (x->>'group') AS id, x->>'groupName' AS name,
         CAST(NULL AS VARCHAR) AS group_id FROM t WHERE x->>'group' IS NOT NULL
  UNION ALL
  SELECT seq, i, 1, 'apparel_' || (x->>'group') || ':' || (x->>'tag'), x->>'tagName',
         'apparel_' || (x->>'group') FROM t WHERE x->>'group' IS NOT NULL AND x->>'tag' IS NOT NULL
)
SELECT id, name, group_id FROM rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, i, sub) = 1
