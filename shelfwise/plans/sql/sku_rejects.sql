-- SKU entries of usable SKU responses tied to a usable detail that cannot become offers, with the
-- first failed check: stock, then price, then colour name, then size name.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
ok AS (SELECT * FROM r WHERE site = 'apparel' AND status BETWEEN 200 AND 299
       AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT seq, body FROM ok WHERE kind = 'detail'
       AND coalesce(json_type(body, '$.result.name'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.rating'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.images'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.breadcrumbs'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.colors'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.sizes'), 'NULL') <> 'NULL'
       AND meta['item_code'] IS NOT NULL),
s AS (SELECT seq, body, CAST(meta['detail_seq'] AS BIGINT) AS detail_seq FROM ok WHERE kind = 'sku'
       AND coalesce(json_type(body, '$.result.l2s'), 'NULL') <> 'NULL' AND coalesce(json_type(body, '$.result.stocks'), 'NULL') <> 'NULL'
       AND coalesce(json_type(body, '$.result.prices'), 'NULL') <> 'NULL'),
e AS (
  SELECT s.seq, CAST(u.i AS INTEGER) AS pos, s.body AS sku, d.body AS detail,
         json_extract(s.body, '$.result.l2s[' || CAST(u.i AS VARCHAR) || ']') AS l
  FROM s JOIN d ON d.seq = s.detail_seq,
       LATERAL (SELECT unnest(range(0, CAST(json_array_length(s.body, '$.result.l2s') AS BIGINT))) AS i) u
),
checked AS (
  SELECT seq, pos, l->>'l2Id' AS l2_id,
         coalesce(list_contains(json_keys(sku, '$.result.stocks'), l->>'l2Id'), FALSE) AS has_stock,
         coalesce(list_contains(json_keys(sku, '$.result.prices'), l->>'l2Id'), FALSE) AS has_price,
         list_filter(CAST(json_extract(detail, '$.result.colors[*]') AS JSON[]),
                     lambda x: (x->>'displayCode') = (l->'color'->>'displayCode'))[-1]->>'name' AS colour,
         list_filter(CAST(json_extract(detail, '$.result.sizes[*]') AS JSON[]),
                     lambda x: (x->>'displayCode') = (l->'size'->>'displayCode'))[-1]->>'name' AS size
  FROM e
)
SELECT seq, pos, l2_id,
       CASE WHEN NOT has_stock THEN 'missing_stock' WHEN NOT has_price THEN 'missing_price'
            WHEN colour IS NULL THEN 'missing_colour' ELSE 'missing_size' END AS reason
FROM checked
WHERE NOT has_stock OR NOT has_price OR colour IS NULL OR size IS NULL
