-- Recheck item codes substituted by the single matching stored offer id.
WITH r AS (SELECT DISTINCT ON (seq) * FROM responses ORDER BY seq),
rows AS (SELECT seq, meta['item_code'] AS item_code FROM r WHERE site = 'market' AND kind = 'recheck'),
m AS (SELECT item_code, count(DISTINCT id) AS n, min(id) AS id FROM catalog_offer
      WHERE item_code IS NOT NULL GROUP BY item_code)
SELECT rows.seq, rows.item_code,
       CASE WHEN m.n = 1 THEN m.id END AS offer_id,
       CASE WHEN m.n = 1 THEN NULL WHEN m.n > 1 THEN 'many_matches' ELSE 'no_match' END AS reason
FROM rows LEFT JOIN m ON m.item_code = rows.item_code
