-- Per top-level marketplace category: grouped products, offers and price range.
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
keyed AS (SELECT *, CASE WHEN shop_code IS NULL OR catch_copy IS NULL THEN id END AS solo FROM e),
grouped AS (
  SELECT *, first(id) OVER (PARTITION BY category_id, shop_code, catch_copy, solo
                            ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            AS founder
  FROM keyed
),
walk(category_id, depth, ancestor_id, path) AS (
  SELECT id, 0, id, [id] FROM catalog_category
  UNION ALL
  SELECT w.category_id, w.depth + 1, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
),
top AS (
  SELECT w.category_id, arg_min(w.ancestor_id, w.depth) AS top_id
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id AND c.level = 1
  GROUP BY w.category_id
),
price AS (
  SELECT id, price FROM e QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos) = 1
)
SELECT t.top_id AS category_id, any_value(c.name) AS name,
       count(DISTINCT g.founder) AS products, count(DISTINCT g.id) AS offers,
       min(p.price) AS min_price, max(p.price) AS max_price
FROM grouped g JOIN top t ON t.category_id = g.category_id
JOIN price p ON p.id = g.id
LEFT JOIN catalog_category c ON c.id = t.top_id
GROUP BY t.top_id
