-- Genres named as children but not fetched, plus the root genre '0' if it was not fetched.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
g AS (SELECT seq, body FROM r WHERE site = 'market' AND kind = 'genre' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.current'), 'NULL') <> 'NULL'),
fetched AS (SELECT DISTINCT body->'current'->>'genreId' AS genre_id FROM g),
named AS (SELECT unnest(json_extract(body, '$.children[*]'))->>'genreId' AS genre_id FROM g
          UNION SELECT '0')
SELECT DISTINCT 'market' AS site, 'genre' AS kind, genre_id FROM named
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM fetched WHERE genre_id IS NOT NULL)
