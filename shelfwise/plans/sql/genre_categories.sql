-- Category rows of each genre document: current genre at position 0, then its children.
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
)
SELECT seq, pos, id, name, parent_id, level FROM grows WHERE id IS NOT NULL
