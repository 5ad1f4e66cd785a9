-- Stored offers that remain after removing the offers of delisted products.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
latest AS (
  SELECT DISTINCT ON (meta['product_id']) meta['product_id'] AS product_id, status, body
  FROM r WHERE site = 'market' AND kind = 'recheck' AND meta['product_id'] IS NOT NULL
  ORDER BY meta['product_id'], seq DESC
),
gone AS (
  SELECT product_id FROM latest
  WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.Items') = 'ARRAY' AND json_array_length(body, '$.Items') = 0
)
SELECT * FROM catalog_offer WHERE product_id NOT IN (SELECT product_id FROM gone)
