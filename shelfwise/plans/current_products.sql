-- The catalogue as last exported: each product's distinct rows from the latest export listing it.
WITH loaded AS (
  SELECT
    trim(uniqid, ' ') AS uniqid, trim(category, ' ') AS Category, trim(product_title, ' ') AS product_title,
    trim(product_description, ' ') AS productdescription, trim(brand, ' ') AS brand,
    trim(pack_size_quantity, ' ') AS pack_size_quantity,
    CASE WHEN regexp_full_match(trim(mrp, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(mrp, ' ') AS FLOAT) END AS mrp,
    CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(price, ' ') AS FLOAT) END AS price,
    trim(offers, ' ') AS offers, trim(combo_offers, ' ') AS combo_offers,
    trim(stock_availibility, ' ') AS stock_availibility,
    CASE WHEN lower(trim(product_title_needs_translation, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE
         WHEN lower(trim(product_title_needs_translation, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN FALSE
    END AS product_title_needs_translation,
    CASE WHEN lower(trim(product_description_needs_translation, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE
         WHEN lower(trim(product_description_needs_translation, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN FALSE
    END AS product_description_needs_translation,
    CAST(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS export_date
  FROM product_feed WHERE corrupt_record IS NULL
), with_id AS (
  SELECT * FROM loaded WHERE uniqid IS NOT NULL AND uniqid <> ''
)
SELECT DISTINCT w.*
FROM with_id w
JOIN (SELECT uniqid, max(export_date) AS d FROM with_id GROUP BY uniqid) m
  ON w.uniqid = m.uniqid AND w.export_date = m.d
