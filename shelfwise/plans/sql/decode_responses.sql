-- Every distinct response, accepted or rejected with the first failing check.
WITH r0 AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
-- Key checks only look at valid JSON (json_type raises on malformed text).
r AS (SELECT seq, site, kind, status, meta, body AS raw,
             CASE WHEN json_valid(body) THEN body END AS body FROM r0),
j AS (
  SELECT seq, site, kind, status, meta, body,
         body IS NOT NULL AND json_type(body) = 'OBJECT' AS is_object
  FROM r
),
k AS (
  SELECT *, CASE kind
    WHEN 'genre' THEN [json_type(body, '$.current')]
    WHEN 'listing' THEN [json_type(body, '$.Items'), json_type(body, '$.pageCount'),
                         CASE WHEN meta['category_id'] IS NOT NULL THEN 'X' END]
    WHEN 'tag' THEN [json_type(body, '$.tagGroups')]
    WHEN 'recheck' THEN [json_type(body, '$.Items'), CASE WHEN meta['product_id'] IS NOT NULL THEN 'X' END]
    WHEN 'taxonomy' THEN [json_type(body, '$.result.genders'), json_type(body, '$.result.classes'),
                          json_type(body, '$.result.categories')]
    WHEN 'index' THEN [json_type(body, '$.result.items'), json_type(body, '$.result.pagination'),
                       CASE WHEN meta['category_id'] IS NOT NULL THEN 'X' END]
    WHEN 'detail' THEN [json_type(body, '$.result.name'), json_type(body, '$.result.rating'),
                        json_type(body, '$.result.images'), json_type(body, '$.result.breadcrumbs'),
                        json_type(body, '$.result.colors'), json_type(body, '$.result.sizes'),
                        CASE WHEN meta['item_code'] IS NOT NULL THEN 'X' END]
    WHEN 'sku' THEN [json_type(body, '$.result.l2s'), json_type(body, '$.result.stocks'),
                     json_type(body, '$.result.prices'),
                     CASE WHEN meta['detail_seq'] IS NOT NULL THEN 'X' END]
    ELSE [] END AS keys
  FROM j
)
SELECT seq, site, kind, reason IS NULL AS accepted, reason FROM (
  SELECT seq, site, kind,
         CASE WHEN status NOT BETWEEN 200 AND 299 THEN 'bad_status'
              WHEN NOT is_object THEN 'bad_json'
              WHEN len(list_filter(keys, lambda x: x IS NULL OR x = 'NULL')) > 0 THEN 'missing_key'
         END AS reason
  FROM k)
