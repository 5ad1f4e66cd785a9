-- Each stale product with the outcome of its latest usable recheck.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
stale AS (
  SELECT DISTINCT p.id
  FROM catalog_product p
  JOIN catalog_product_category pc ON pc.product_id = p.id
  JOIN catalog_category c ON c.id = pc.category_id AND c.deactivated IS FALSE
  WHERE p.id LIKE 'market\_%' ESCAPE '\' AND p.is_active IS TRUE
    AND p.modified_at < TIMESTAMP '2026-12-31 00:00:00' - INTERVAL 31 DAY
),
rc AS (
  SELECT meta['product_id'] AS product_id, body FROM r
  WHERE site = 'market' AND kind = 'recheck' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND meta['product_id'] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meta['product_id'] ORDER BY seq DESC) = 1
)
SELECT s.id AS product_id,
       CASE WHEN json_type(rc.body, '$.Items') = 'ARRAY' AND json_array_length(rc.body, '$.Items') = 0 THEN 'delisted'
            WHEN json_type(rc.body, '$.Items') = 'ARRAY' THEN 'listed'
            ELSE 'unchecked' END AS outcome
FROM stale s LEFT JOIN rc ON rc.product_id = s.id
