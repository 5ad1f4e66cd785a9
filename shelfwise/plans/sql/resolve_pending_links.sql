-- Pending pairs, released when their tag is stored or arrived in a tag document.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
tt AS (SELECT seq, body FROM r WHERE site = 'market' AND kind = 'tag' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.tagGroups'), 'NULL') <> 'NULL'),
arrived AS (SELECT id FROM catalog_tag UNION SELECT id FROM (SELECT seq, CAST(g.i AS BIGINT) AS gpos, -1 AS tpos, 'market_' || (g.x->>'tagGroupId') AS id,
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
              FROM tt))) WHERE id IS NOT NULL)
SELECT DISTINCT productinventory_id, tag_id,
       CASE WHEN tag_id IN (SELECT id FROM arrived) THEN 'released' ELSE 'pending' END AS status
FROM pending_tag_links
