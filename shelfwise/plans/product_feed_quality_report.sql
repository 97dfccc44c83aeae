-- Per export file: malformed records, missing ids, unparsable prices and flags, repeated rows.
WITH flags AS (
  SELECT *,
    CASE WHEN lower(trim(product_title_needs_translation, ' ')) IN ('t','true','y','yes','1','f','false','n','no','0')
         THEN 0 WHEN product_title_needs_translation IS NULL THEN 0 ELSE 1 END
    + CASE WHEN lower(trim(product_description_needs_translation, ' ')) IN ('t','true','y','yes','1','f','false','n','no','0')
         THEN 0 WHEN product_description_needs_translation IS NULL THEN 0 ELSE 1 END AS nbad_flags,
    CASE WHEN mrp IS NOT NULL AND NOT regexp_full_match(trim(mrp, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN 1 ELSE 0 END AS nbad_mrp,
    CASE WHEN price IS NOT NULL AND NOT regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
         THEN 1 ELSE 0 END AS nbad_price
  FROM product_feed
), distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM product_feed) GROUP BY source_file
)
SELECT f.source_file,
       count(*) AS rows,
       count(corrupt_record) AS malformed,
       sum(CASE WHEN corrupt_record IS NULL AND coalesce(trim(uniqid, ' '), '') = '' THEN 1 ELSE 0 END) AS missing_uniqid,
       sum(CASE WHEN corrupt_record IS NULL THEN nbad_mrp ELSE 0 END) AS bad_mrp,
       sum(CASE WHEN corrupt_record IS NULL THEN nbad_price ELSE 0 END) AS bad_price,
       sum(CASE WHEN corrupt_record IS NULL THEN nbad_flags ELSE 0 END) AS bad_flags,
       count(*) - any_value(d.n) AS repeated_rows
FROM flags f JOIN distinct_rows d ON f.source_file = d.source_file
GROUP BY f.source_file
