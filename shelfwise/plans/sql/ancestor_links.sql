-- Links of each new founder to its listing category and all ancestors of that category.
WITH RECURSIVE r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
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
keyed AS (
  SELECT *, CASE WHEN shop_code IS NULL OR catch_copy IS NULL THEN id END AS solo FROM e
),
founder AS (
  SELECT category_id, shop_code, catch_copy, solo,
         first(id ORDER BY seq, pos) AS founder_id, min(seq) AS fseq
  FROM keyed GROUP BY category_id, shop_code, catch_copy, solo
),
stored AS (
  SELECT pc.category_id, p.shop_code, p.catch_copy, min(p.id) AS stored_id
  FROM catalog_product p JOIN catalog_product_category pc ON pc.product_id = p.id
  WHERE p.shop_code IS NOT NULL AND p.catch_copy IS NOT NULL
  GROUP BY pc.category_id, p.shop_code, p.catch_copy
),
grp AS (
  SELECT f.*, s.stored_id, coalesce(s.stored_id, f.founder_id) AS product_id
  FROM founder f LEFT JOIN stored s
    ON s.category_id = f.category_id AND s.shop_code = f.shop_code AND s.catch_copy = f.catch_copy
),
assigned AS (
  SELECT k.*, g.product_id, g.stored_id IS NULL AND k.id = g.founder_id AS is_founder
  FROM keyed k JOIN grp g
    ON g.category_id = k.category_id AND g.shop_code IS NOT DISTINCT FROM k.shop_code
   AND g.catch_copy IS NOT DISTINCT FROM k.catch_copy AND g.solo IS NOT DISTINCT FROM k.solo
),
founders AS (
  SELECT a.* FROM assigned a JOIN grp g
    ON g.category_id = a.category_id AND g.shop_code IS NOT DISTINCT FROM a.shop_code
   AND g.catch_copy IS NOT DISTINCT FROM a.catch_copy AND g.solo IS NOT DISTINCT FROM a.solo
  WHERE g.stored_id IS NULL
  QUALIFY row_number() OVER (PARTITION BY a.category_id, a.shop_code, a.catch_copy, a.solo
                             ORDER BY a.seq, a.pos) = 1
),
walk(category_id, ancestor_id, path) AS (
  SELECT DISTINCT category_id, category_id, [category_id] FROM founders
  UNION ALL
  SELECT w.category_id, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
)
SELECT DISTINCT f.id AS product_id, w.ancestor_id AS category_id
FROM founders f JOIN walk w ON w.category_id = f.category_id
