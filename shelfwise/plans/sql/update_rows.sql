-- Stored offers updated with the latest non-null listed values; unmatched entries ignored.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
li AS (
  SELECT seq, fetched_at, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL'
),
e0 AS (
  SELECT seq, unnest(json_extract(body, '$.Items[*]')) AS e,
         unnest(range(0, CAST(json_array_length(body, '$.Items') AS BIGINT))) AS pos FROM li
),
v AS (
  SELECT 'market_' || (e->>'itemCode') AS id, seq, pos,
         CAST(e->>'itemPrice' AS DECIMAL(18,2)) AS site_price, e->>'itemUrl' AS product_url,
         e->>'itemName' AS name FROM e0
),
latest AS (
  SELECT id,
    arg_max(site_price, (seq, -pos)) FILTER (WHERE site_price IS NOT NULL) AS site_price,
    arg_max(product_url, (seq, -pos)) FILTER (WHERE product_url IS NOT NULL) AS product_url,
    arg_max(name, (seq, -pos)) FILTER (WHERE name IS NOT NULL) AS name
  FROM v WHERE id IS NOT NULL GROUP BY id
)
SELECT o.id, o.product_id, o.item_code, coalesce(l.site_price, o.site_price) AS site_price,
       coalesce(l.product_url, o.product_url) AS product_url, coalesce(l.name, o.name) AS name,
       o.quantity, o.status_code, o.color_image
FROM catalog_offer o LEFT JOIN latest l ON l.id = o.id
