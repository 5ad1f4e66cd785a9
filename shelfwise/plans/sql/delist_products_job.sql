-- Offers left after deleting products whose latest 2xx recheck listed no items.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
rc AS (
  SELECT meta['product_id'] AS product_id, body FROM r
  WHERE site = 'market' AND kind = 'recheck' AND status BETWEEN 200 AND 299 AND meta['product_id'] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta['product_id'] ORDER BY seq DESC) = 1
),
gone AS (SELECT product_id FROM rc WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Items') = 'ARRAY'
         AND json_array_length(body, '$.Items') = 0)
SELECT id, product_id FROM catalog_offer WHERE product_id NOT IN (SELECT product_id FROM gone)
