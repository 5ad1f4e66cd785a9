-- Active level-1 categories of both sites.
SELECT split_part(id, '_', 1) AS site, id
FROM catalog_category
WHERE level = 1 AND deactivated IS FALSE
