-- Five nearest products of the same category and another brand, per product.
WITH latest AS (
  SELECT uniqid, vector FROM (
    SELECT *, row_number() OVER (PARTITION BY uniqid ORDER BY embedded_at DESC, model ASC) AS rn
    FROM product_vectors WHERE vector IS NOT NULL AND len(vector) = 1024
  ) WHERE rn = 1
), loaded AS (
  SELECT trim(uniqid, ' ') AS uniqid, trim(category, ' ') AS Category, trim(brand, ' ') AS brand,
         CAST(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS export_date
  FROM product_feed WHERE corrupt_record IS NULL
), cur AS (
  SELECT l.* FROM loaded l
  JOIN (SELECT uniqid, max(export_date) AS d FROM loaded WHERE uniqid IS NOT NULL AND uniqid <> '' GROUP BY uniqid) m
    ON l.uniqid = m.uniqid AND l.export_date = m.d
), attrs AS (
  SELECT uniqid, any_value(Category) AS Category, any_value(brand) AS brand
  FROM (SELECT DISTINCT uniqid, Category, brand FROM cur)
  GROUP BY uniqid
  HAVING count(*) = 1 AND bool_and(Category IS NOT NULL) AND bool_and(brand IS NOT NULL)
), items AS (
  SELECT l.uniqid, l.vector, a.Category, a.brand FROM latest l JOIN attrs a ON l.uniqid = a.uniqid
), pairs AS (
  SELECT a.uniqid, b.uniqid AS competitor_uniqid, b.brand AS competitor_brand,
         list_distance(CAST(a.vector AS DOUBLE[]), CAST(b.vector AS DOUBLE[])) AS distance
  FROM items a JOIN items b ON a.Category = b.Category AND a.brand <> b.brand
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uniqid ORDER BY round(distance, 6), competitor_uniqid) AS rank
  FROM pairs
)
SELECT uniqid, CAST(rank AS INTEGER) AS rank, competitor_uniqid, competitor_brand, distance
FROM ranked WHERE rank <= 5
