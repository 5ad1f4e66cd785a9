-- Offer ids split at the first underscore.
SELECT id,
       CASE WHEN strpos(id, '_') > 0 THEN split_part(id, '_', 1) END AS site,
       CASE WHEN strpos(id, '_') > 0 THEN substr(id, strpos(id, '_') + 1) END AS native_id,
       CASE WHEN strpos(product_id, '_') > 0 THEN substr(product_id, strpos(product_id, '_') + 1) END
         AS native_product_id
FROM catalog_offer
