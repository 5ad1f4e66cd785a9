-- Stored product each listing variant key must join, if any.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
l AS (
  SELECT seq, fetched_at, meta['category_id'] AS category_id, meta['page_num'] AS page_num, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.pageCount'), 'NULL') <> 'NULL' AND meta['category_id'] IS NOT NULL
),
e0 AS (
  SELECT seq, fetched_at, category_id, unnest(json_extract(body, '$.Items[*]')) AS e,
         unnest(range(0, CAST(json_array_length(body, '$.Items') AS BIGINT))) AS pos
  FROM l
),
e1 AS (
  SELECT seq, fetched_at, category_id, CAST(pos AS INTEGER) AS pos, e->>'itemCode' AS item_code,
         'market_' || (e->>'itemCode') AS id, e->>'itemName' AS item_name,
         e->>'itemCaption' AS item_caption, e->>'catchcopy' AS catch_copy,
         e->>'shopCode' AS shop_code, e->>'shopUrl' AS shop_url, e->>'itemUrl' AS item_url,
         CAST(e->>'itemPrice' AS DECIMAL(18,2)) AS price,
         CAST(e->>'reviewAverage' AS DOUBLE) AS rating, CAST(e->>'reviewCount' AS BIGINT) AS reviews,
         e->'mediumImageUrls' AS medium, e->'smallImageUrls' AS small
  FROM e0
),
e AS (
  SELECT * FROM e1 WHERE item_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq, item_code ORDER BY pos) = 1
),
keys AS (
  SELECT DISTINCT category_id, shop_code, catch_copy FROM e
  WHERE shop_code IS NOT NULL AND catch_copy IS NOT NULL
),
stored AS (
  SELECT pc.category_id, p.shop_code, p.catch_copy, min(p.id) AS stored_id
  FROM catalog_product p JOIN catalog_product_category pc ON pc.product_id = p.id
  GROUP BY pc.category_id, p.shop_code, p.catch_copy
)
SELECT k.category_id, k.shop_code, k.catch_copy, s.stored_id
FROM keys k LEFT JOIN stored s
  ON s.category_id = k.category_id AND s.shop_code = k.shop_code AND s.catch_copy = k.catch_copy
