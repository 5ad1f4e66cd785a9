-- Offer table after applying every usable listing page to the stored catalog.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
l AS (
  SELECT seq, fetched_at, meta['category_id'] AS category_id, body FROM r
  WHERE site = 'market' AND kind = 'listing' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.Items'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.pageCount'), 'NULL') <> 'NULL' AND meta['category_id'] IS NOT NULL
),
e0 AS (
  SELECT seq, category_id, unnest(json_extract(body, '$.Items[*]')) AS e,
         unnest(range(0, CAST(json_array_length(body, '$.Items') AS BIGINT))) AS pos
  FROM l
),
e AS (
  SELECT seq, category_id, CAST(pos AS INTEGER) AS pos, e->>'itemCode' AS item_code,
         'market_' || (e->>'itemCode') AS id, e->>'itemName' AS name, e->>'catchcopy' AS catch_copy,
         e->>'shopCode' AS shop_code, e->>'itemUrl' AS product_url,
         CAST(e->>'itemPrice' AS DECIMAL(18,2)) AS site_price
  FROM e0 WHERE e->>'itemCode' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq, e->>'itemCode' ORDER BY pos) = 1
),
keyed AS (SELECT *, CASE WHEN shop_code IS NULL OR catch_copy IS NULL THEN id END AS solo FROM e),
founder AS (
  SELECT category_id, shop_code, catch_copy, solo, first(id ORDER BY seq, pos) AS founder_id
  FROM keyed GROUP BY ALL
),
stored AS (
  SELECT pc.category_id, p.shop_code, p.catch_copy, min(p.id) AS stored_id
  FROM catalog_product p JOIN catalog_product_category pc ON pc.product_id = p.id
  WHERE p.shop_code IS NOT NULL AND p.catch_copy IS NOT NULL GROUP BY ALL
),
assigned AS (
  SELECT k.*, coalesce(s.stored_id, f.founder_id) AS product_id
  FROM keyed k JOIN founder f
    ON f.category_id = k.category_id AND f.shop_code IS NOT DISTINCT FROM k.shop_code
   AND f.catch_copy IS NOT DISTINCT FROM k.catch_copy AND f.solo IS NOT DISTINCT FROM k.solo
  LEFT JOIN stored s ON s.category_id = f.category_id AND s.shop_code = f.shop_code
   AND s.catch_copy = f.catch_copy
),
latest AS (
  SELECT id,
    arg_max(product_id, (seq, -pos)) FILTER (WHERE product_id IS NOT NULL) AS product_id,
    arg_max(item_code, (seq, -pos)) FILTER (WHERE item_code IS NOT NULL) AS item_code,
    arg_max(site_price, (seq, -pos)) FILTER (WHERE site_price IS NOT NULL) AS site_price,
    arg_max(product_url, (seq, -pos)) FILTER (WHERE product_url IS NOT NULL) AS product_url,
    arg_max(name, (seq, -pos)) FILTER (WHERE name IS NOT NULL) AS name
  FROM assigned GROUP BY id
)
SELECT coalesce(o.id, l.id) AS id, coalesce(l.product_id, o.product_id) AS product_id,
       coalesce(l.item_code, o.item_code) AS item_code, coalesce(l.site_price, o.site_price) AS site_price,
       coalesce(l.product_url, o.product_url) AS product_url, coalesce(l.name, o.name) AS name,
       o.quantity, o.status_code, o.color_image
FROM catalog_offer o FULL OUTER JOIN latest l ON l.id = o.id
