-- First listing entry of each offer by (seq, position), repeats within a page included.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
l AS (
  SELECT seq, fetched_at, meta['category_id'] AS category_id, meta['page_num'] AS page_num, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.pageCount'), 'NULL') <> 'NULL' AND meta['category_id'] IS NOT NULL
),
e0 AS (
  SELECT seq, unnest(json_extract(body, '$.Items[*]')) AS e,
         unnest(range(0, CAST(json_array_length(body, '$.Items') AS BIGINT))) AS pos
  FROM l
)
SELECT 'market_' || (e->>'itemCode') AS id, seq, CAST(pos AS INTEGER) AS pos,
       CAST(e->>'itemPrice' AS DECIMAL(18,2)) AS site_price
FROM e0 WHERE e->>'itemCode' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e->>'itemCode' ORDER BY seq, pos) = 1
