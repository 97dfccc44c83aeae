-- (export file, product id) pairs whose rows differ within that export.
WITH t AS (
  SELECT source_file, trim(uniqid, ' ') AS uniqid, trim(category, ' ') AS c1, trim(product_title, ' ') AS c2,
         trim(product_description, ' ') AS c3, trim(brand, ' ') AS c4, trim(pack_size_quantity, ' ') AS c5,
         trim(mrp, ' ') AS c6, trim(price, ' ') AS c7, trim(offers, ' ') AS c8, trim(combo_offers, ' ') AS c9,
         trim(stock_availibility, ' ') AS c10, trim(product_title_needs_translation, ' ') AS c11,
         trim(product_description_needs_translation, ' ') AS c12
  FROM product_feed WHERE corrupt_record IS NULL
), g AS (
  SELECT source_file, uniqid, count(*) AS n
  FROM t WHERE coalesce(uniqid, '') <> ''
  GROUP BY source_file, uniqid, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12
)
SELECT source_file, uniqid, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM g GROUP BY source_file, uniqid HAVING count(*) >= 2
