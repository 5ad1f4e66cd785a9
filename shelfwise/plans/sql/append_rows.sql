-- Pending links: stored rows plus every listed link to a tag missing from the tag table.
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
)
SELECT productinventory_id, tag_id, first_seen FROM pending_tag_links
UNION ALL
SELECT productinventory_id, tag_id, fetched_at FROM pairs
WHERE productinventory_id IS NOT NULL AND tag_id IS NOT NULL
  AND tag_id NOT IN (SELECT id FROM catalog_tag)
