-- Incoming listed offer ids labelled insert or update.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
li AS (
  SELECT seq, fetched_at, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL'
),
ids AS (SELECT DISTINCT 'market_' || (unnest(json_extract(body, '$.Items[*]'))->>'itemCode') AS id FROM li)
SELECT id, CASE WHEN id IN (SELECT id FROM catalog_offer) THEN 'update' ELSE 'insert' END AS action
FROM ids WHERE id IS NOT NULL
