-- Category table after upserting genre rows (latest non-null value per column wins).
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
g AS (SELECT seq, body FROM r WHERE site = 'market' AND kind = 'genre' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.current'), 'NULL') <> 'NULL'),
grows AS (
  SELECT seq, 0 AS pos, 'market_' || (body->'current'->>'genreId') AS id,
         body->'current'->>'genreName' AS name,
         'market_' || (json_extract(body, '$.parents[*]')[-1]->>'genreId') AS parent_id,
         CAST(body->'current'->>'genreLevel' AS INTEGER) AS level
  FROM g
  UNION ALL
  SELECT seq, CAST(i + 1 AS INTEGER), 'market_' || (c->>'genreId'), c->>'genreName', cur,
         CAST(c->>'genreLevel' AS INTEGER)
  FROM (SELECT seq, 'market_' || (body->'current'->>'genreId') AS cur,
               unnest(json_extract(body, '$.children[*]')) AS c,
               unnest(range(0, CAST(coalesce(json_array_length(body, '$.children'), 0) AS BIGINT))) AS i
        FROM g)
),
latest AS (
  SELECT id,
    arg_max(name, (seq, -pos)) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(parent_id, (seq, -pos)) FILTER (WHERE parent_id IS NOT NULL) AS parent_id,
    arg_max(level, (seq, -pos)) FILTER (WHERE level IS NOT NULL) AS level
  FROM grows WHERE id IS NOT NULL GROUP BY id
)
SELECT coalesce(c.id, l.id) AS id, coalesce(l.name, c.name) AS name,
       coalesce(l.parent_id, c.parent_id) AS parent_id, coalesce(l.level, c.level) AS level,
       CASE WHEN c.id IS NULL THEN FALSE ELSE c.deactivated END AS deactivated
FROM catalog_category c FULL OUTER JOIN latest l ON l.id = c.id
