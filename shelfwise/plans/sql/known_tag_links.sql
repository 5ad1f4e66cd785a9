-- Listed offer-tag pairs whose tag is stored or named in usable listing tag groups.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
li AS (
  SELECT seq, fetched_at, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL'
),
ent AS (
  SELECT seq, fetched_at, unnest(json_extract(body, '$.Items[*]')) AS e FROM li
),
pairs AS (
  SELECT 'market_' || (e->>'itemCode') AS productinventory_id,
         'market_' || unnest(json_extract_string(e, '$.tagIds[*]')) AS tag_id, fetched_at
  FROM ent
),
grp AS (SELECT seq, CAST(g.i AS BIGINT) AS gpos, -1 AS tpos, 'market_' || (g.x->>'tagGroupId') AS id,
         g.x->>'tagGroupName' AS name, CAST(NULL AS VARCHAR) AS group_id
  FROM (SELECT seq, unnest(json_extract(body, '$.TagInformation[*]')) AS x,
               unnest(range(0, CAST(json_array_length(body, '$.TagInformation') AS BIGINT))) AS i FROM li) g
  UNION ALL
  SELECT seq, gpos, CAST(j AS INTEGER), 'market_' || (y->>'tagId'), y->>'tagName',
         'market_' || (x->>'tagGroupId')
  FROM (SELECT seq, gpos, x, unnest(json_extract(x, '$.tags[*]')) AS y,
               unnest(range(0, CAST(coalesce(json_array_length(x, '$.tags'), 0) AS BIGINT))) AS j
        FROM (SELECT seq, unnest(json_extract(body, '$.TagInformation[*]')) AS x,
                     unnest(range(0, CAST(json_array_length(body, '$.TagInformation') AS BIGINT))) AS gpos
              FROM li))),
known AS (SELECT id FROM catalog_tag UNION SELECT id FROM grp)
SELECT DISTINCT productinventory_id, tag_id FROM pairs
WHERE productinventory_id IS NOT NULL AND tag_id IN (SELECT id FROM known)
