-- Inserted, updated and deleted products between consecutive export dates.
WITH loaded AS (
  SELECT DISTINCT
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
), snap AS (
  SELECT * FROM loaded WHERE uniqid IS NOT NULL AND uniqid <> ''
), dates AS (
  SELECT export_date AS d, lead(export_date) OVER (ORDER BY export_date) AS next_d
  FROM (SELECT DISTINCT export_date FROM snap)
), pairs AS (
  SELECT d AS from_date, next_d AS to_date FROM dates WHERE next_d IS NOT NULL
), ids AS (
  SELECT DISTINCT p.from_date, p.to_date, s.uniqid
  FROM pairs p JOIN snap s ON s.export_date IN (p.from_date, p.to_date)
), diff AS (
  SELECT i.from_date, i.to_date, i.uniqid,
    EXISTS (SELECT 1 FROM snap a WHERE a.uniqid = i.uniqid AND a.export_date = i.from_date) AS in_old,
    EXISTS (SELECT 1 FROM snap b WHERE b.uniqid = i.uniqid AND b.export_date = i.to_date) AS in_new,
    EXISTS (
      (SELECT * EXCLUDE (export_date) FROM snap a WHERE a.uniqid = i.uniqid AND a.export_date = i.from_date
       EXCEPT SELECT * EXCLUDE (export_date) FROM snap b WHERE b.uniqid = i.uniqid AND b.export_date = i.to_date)
      UNION ALL
      (SELECT * EXCLUDE (export_date) FROM snap b WHERE b.uniqid = i.uniqid AND b.export_date = i.to_date
       EXCEPT SELECT * EXCLUDE (export_date) FROM snap a WHERE a.uniqid = i.uniqid AND a.export_date = i.from_date)
    ) AS differs
  FROM ids i
)
SELECT from_date, to_date, uniqid,
       CASE WHEN NOT in_old THEN 'insert' WHEN NOT in_new THEN 'delete' ELSE 'update' END AS change_type
FROM diff
WHERE NOT in_old OR NOT in_new OR differs
