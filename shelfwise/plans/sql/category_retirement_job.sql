-- Stored categories with their flag, true for all that can't be reached from the shops' current trees.
WITH RECURSIVE ok AS (
  SELECT DISTINCT ON (seq) seq, kind, body FROM responses
  WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND ((site = 'market' AND kind = 'genre' AND coalesce(json_type(body, '$.current'), 'NULL') <> 'NULL')
      OR (site = 'apparel' AND kind = 'taxonomy' AND coalesce(json_type(body, '$.result.genders'), 'NULL') <> 'NULL'
          AND coalesce(json_type(body, '$.result.classes'), 'NULL') <> 'NULL'
          AND coalesce(json_type(body, '$.result.categories'), 'NULL') <> 'NULL'))
  ORDER BY seq
),
genre AS (
  SELECT 'market_' || (body->'current'->>'genreId') AS parent_id, body
  FROM ok WHERE kind = 'genre' AND (body->'current'->>'genreId') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY seq DESC) = 1
),
taxonomy AS (SELECT body FROM ok WHERE kind = 'taxonomy' ORDER BY seq DESC LIMIT 1),
edge AS (
  SELECT parent_id, 'market_' || (unnest(json_extract(body, '$.children[*]'))->>'genreId') AS id FROM genre
  UNION ALL
  SELECT parent_id, id FROM catalog_category
  WHERE starts_with(parent_id, 'market_') AND parent_id NOT IN (SELECT parent_id FROM genre)
  UNION ALL
  SELECT parent_id, id FROM catalog_category WHERE starts_with(id, 'apparel_') AND level >= 4
),
live(id) AS (
  SELECT 'market_0'
  UNION
  SELECT 'apparel_' || (x->>'id') FROM (
    SELECT unnest(json_extract(body, '$.result.*[*]')) AS x FROM taxonomy)
  UNION
  SELECT e.id FROM live l JOIN edge e ON e.parent_id = l.id
)
SELECT id, CASE WHEN id IN (SELECT id FROM live WHERE id IS NOT NULL) THEN deactivated
                WHEN starts_with(id, 'market_') THEN TRUE
                WHEN starts_with(id, 'apparel_') AND EXISTS (FROM taxonomy) THEN TRUE
                ELSE deactivated END AS deactivated
FROM catalog_category
