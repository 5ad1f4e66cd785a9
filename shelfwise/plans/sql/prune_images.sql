-- Stored images with refreshed products' lists replaced by their freshest non-empty list.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
di AS (SELECT seq, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL),
lists AS (
  SELECT seq, 'apparel_' || meta['item_code'] AS product_id,
         list_filter(json_extract_string(body, '$.result.images.main.*.image'), lambda u: u IS NOT NULL AND u <> '') AS main,
         list_filter(json_extract_string(body, '$.result.images.sub[*].image'), lambda u: u IS NOT NULL AND u <> '') AS sub
  FROM di
),
chosen AS (SELECT seq, product_id, CASE WHEN len(main) > 0 THEN main ELSE sub END AS urls FROM lists),
fresh AS (SELECT * FROM chosen WHERE len(urls) > 0
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT product_id, url FROM catalog_product_image WHERE product_id NOT IN (SELECT product_id FROM fresh)
UNION ALL
SELECT DISTINCT product_id, unnest(urls) FROM fresh
