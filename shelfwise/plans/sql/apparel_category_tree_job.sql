-- Category table after upserting taxonomy rows (latest non-null value per column wins).
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
t AS (SELECT seq, body FROM r WHERE site = 'apparel' AND kind = 'taxonomy' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.genders'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.classes'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.categories'), 'NULL') <> 'NULL'),
trows AS (
  SELECT seq, lv, CAST(i AS INTEGER) AS pos, 'apparel_' || (x->>'id') AS id, x->>'name' AS name,
         'apparel_' || (json_extract(x, '$.parents[*]')[-1]->>'id') AS parent_id
  FROM (
    SELECT seq, 1 AS lv, unnest(json_extract(body, '$.result.genders[*]')) AS x,
           unnest(range(0, CAST(json_array_length(body, '$.result.genders') AS BIGINT))) AS i FROM t
    UNION ALL
    SELECT seq, 2, unnest(json_extract(body, '$.result.classes[*]')),
           unnest(range(0, CAST(json_array_length(body, '$.result.classes') AS BIGINT))) FROM t
    UNION ALL
    SELECT seq, 3, unnest(json_extract(body, '$.result.categories[*]')),
           unnest(range(0, CAST(json_array_length(body, '$.result.categories') AS BIGINT))) FROM t)
),
latest AS (
  SELECT id,
    arg_max(name, (seq, -lv, -pos)) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(parent_id, (seq, -lv, -pos)) FILTER (WHERE parent_id IS NOT NULL) AS parent_id,
    arg_max(lv, (seq, -lv, -pos)) AS level
  FROM trows WHERE id IS NOT NULL GROUP BY id
)
SELECT coalesce(c.id, l.id) AS id, coalesce(l.name, c.name) AS name,
       coalesce(l.parent_id, c.parent_id) AS parent_id, coalesce(l.level, c.level) AS level,
       CASE WHEN c.id IS NULL THEN FALSE ELSE c.deactivated END AS deactivated
FROM catalog_category c FULL OUTER JOIN latest l ON l.id = c.id
