-- Image URLs of each product's latest detail: main images, else secondary ones.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
d AS (SELECT seq, fetched_at, meta, body FROM r WHERE site = 'apparel' AND kind = 'detail'
       AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL' AND meta['item_code'] IS NOT NULL),
lists AS (
  SELECT seq, 'apparel_' || meta['item_code'] AS product_id,
         list_filter(json_extract_string(body, '$.result.images.main.*.image'), lambda u: u IS NOT NULL AND u <> '') AS main,
         list_filter(json_extract_string(body, '$.result.images.sub[*].image'), lambda u: u IS NOT NULL AND u <> '') AS sub
  FROM d
),
latest AS (SELECT * FROM lists QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT DISTINCT product_id, unnest(CASE WHEN len(main) > 0 THEN main ELSE sub END) AS url FROM latest
