-- Tag table with tags named in listings and tag documents inserted when missing.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
lt AS (SELECT seq, body FROM r WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.TagInformation'), 'NULL') <> 'NULL'),
tt AS (SELECT seq, body FROM r WHERE site = 'market' AND kind = 'tag' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.tagGroups'), 'NULL') <> 'NULL'),
rows AS (SELECT seq, CAST(g.i AS BIGINT) AS gpos, -1 AS tpos, 'market_' || (g.x->>'tagGroupId') AS id,
         g.x->>'tagGroupName' AS name, CAST(NULL AS VARCHAR) AS group_id
  FROM (SELECT seq, unnest(json_extract(body, '$.TagInformation[*]')) AS x,
               unnest(range(0, CAST(json_array_length(body, '$.TagInformation') AS BIGINT))) AS i FROM lt) g
  UNION ALL
  SELECT seq, gpos, CAST(j AS INTEGER), 'market_' || (y->>'tagId'), y->>'tagName',
         'market_' || (x->>'tagGroupId')
  FROM (SELECT seq, gpos, x, unnest(json_extract(x, '$.tags[*]')) AS y,
               unnest(range(0, CAST(coalesce(json_array_length(x, '$.tags'), 0) AS BIGINT))) AS j
        FROM (SELECT seq, unnest(json_extract(body, '$.TagInformation[*]')) AS x,
                     unnest(range(0, CAST(json_array_length(body, '$.TagInformation') AS BIGINT))) AS gpos
              FROM lt)) UNION ALL SELECT seq, CAST(g.i AS BIGINT) AS gpos, -1 AS tpos, 'market_' || (g.x->>'tagGroupId') AS id,
         g.x->>'tagGroupName' AS name, CAST(NULL AS VARCHAR) AS group_id
  FROM (SELECT seq, unnest(json_extract(body, '$.tagGroups[*]')) AS x,
               unnest(range(0, CAST(json_array_length(body, '$.tagGroups') AS BIGINT))) AS i FROM tt) g
  UNION ALL
  SELECT seq, gpos, CAST(j AS INTEGER), 'market_' || (y->>'tagId'), y->>'tagName',
         'market_' || (x->>'tagGroupId')
  FROM (SELECT seq, gpos, x, unnest(json_extract(x, '$.tags[*]')) AS y,
               unnest(range(0, CAST(coalesce(json_array_length(x, '$.tags'), 0) AS BIGINT))) AS j
        FROM (SELECT seq, unnest(json_extract(body, '$.tagGroups[*]')) AS x,
                     unnest(range(0, CAST(json_array_length(body, '$.tagGroups') AS BIGINT))) AS gpos
              FROM tt))),
firsts AS (
  SELECT id, name, group_id FROM rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, gpos, tpos) = 1
)
SELECT id, name, group_id FROM catalog_tag
UNION ALL
SELECT id, name, group_id FROM firsts WHERE id NOT IN (SELECT id FROM catalog_tag)
