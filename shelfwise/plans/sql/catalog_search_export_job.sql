-- One document per active product, with its offers' price range and sorted lists of what it links to.
WITH RECURSIVE walk(category_id, ancestor_id, path) AS (
  SELECT id, id, [id] FROM catalog_category
  UNION ALL
  SELECT w.category_id, c.parent_id, list_append(w.path, c.parent_id)
  FROM walk w JOIN catalog_category c ON c.id = w.ancestor_id
  WHERE c.parent_id IS NOT NULL AND NOT list_contains(w.path, c.parent_id)
),
o AS (SELECT product_id, count(*) AS offers, min(site_price) AS min_price, max(site_price) AS max_price
      FROM catalog_offer GROUP BY ALL),
i AS (SELECT product_id, list(url ORDER BY url) AS image_urls
      FROM (SELECT DISTINCT product_id, url FROM catalog_product_image) GROUP BY ALL),
c AS (SELECT product_id, list({'id': id, 'name': name} ORDER BY id) AS categories
      FROM (SELECT DISTINCT pc.product_id, k.id, k.name FROM catalog_product_category pc
            JOIN walk w USING (category_id) JOIN catalog_category k ON k.id = w.ancestor_id
            WHERE k.deactivated = false) GROUP BY ALL),
t AS (SELECT product_id, list({'id': id, 'name': name} ORDER BY id) AS tags
      FROM (SELECT DISTINCT f.product_id, k.id, k.name FROM catalog_offer f
            JOIN catalog_offer_tag l ON l.productinventory_id = f.id JOIN catalog_tag k ON k.id = l.tag_id)
      GROUP BY ALL)
SELECT p.id, p.name, p.description, p.shop_code, CAST(coalesce(o.offers, 0) AS BIGINT) AS offers,
       o.min_price, o.max_price, coalesce(i.image_urls, []) AS image_urls,
       coalesce(c.categories, []) AS categories, coalesce(t.tags, []) AS tags
FROM catalog_product p LEFT JOIN o ON o.product_id = p.id LEFT JOIN i ON i.product_id = p.id
LEFT JOIN c ON c.product_id = p.id LEFT JOIN t ON t.product_id = p.id
WHERE p.is_active
