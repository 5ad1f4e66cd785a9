-- Stored products of the marketplace site.
SELECT * FROM catalog_product WHERE starts_with(id, 'market_')
