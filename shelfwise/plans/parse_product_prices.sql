-- Trimmed price texts beside their parsed float values.
SELECT trim(uniqid, ' ') AS uniqid,
       trim(mrp, ' ') AS mrp_text,
       trim(price, ' ') AS price_text,
       CASE WHEN regexp_full_match(trim(mrp, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(mrp, ' ') AS FLOAT) END AS mrp,
       CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(price, ' ') AS FLOAT) END AS price
FROM product_feed
WHERE corrupt_record IS NULL
