-- Stored offers whose latest listed price differs from the stored price.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
li AS (
  SELECT seq, fetched_at, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL'
),
e0 AS (
  SELECT seq, unnest(json_extract(body, '$.Items[*]')) AS e,
         unnest(range(0, CAST(json_array_length(body, '$.Items') AS BIGINT))) AS pos FROM li
),
latest AS (
  SELECT 'market_' || (e->>'itemCode') AS id, CAST(e->>'itemPrice' AS DECIMAL(18,2)) AS new_price
  FROM e0 WHERE e->>'itemCode' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e->>'itemCode' ORDER BY seq DESC, pos) = 1
)
SELECT o.id, o.site_price AS old_price, l.new_price
FROM catalog_offer o JOIN latest l ON l.id = o.id
WHERE l.new_price IS NOT NULL AND o.site_price IS DISTINCT FROM l.new_price
