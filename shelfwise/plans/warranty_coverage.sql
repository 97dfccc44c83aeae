-- Current product ids and accepted warranty ids, each flagged by where it occurs.
WITH loaded AS (
  SELECT trim(uniqid, ' ') AS uniqid FROM product_feed WHERE corrupt_record IS NULL
), docs AS (
  SELECT url_decode(replace(substr(path, length('file:/landing/warranty-docs/') + 1), '+', '%2B')) AS file_name
  FROM warranty_files WHERE starts_with(path, 'file:/landing/warranty-docs/')
), accepted AS (
  SELECT DISTINCT substr(file_name, 10, length(file_name) - 14) AS product_id FROM docs
  WHERE strpos(file_name, '/') = 0 AND starts_with(file_name, 'Warranty_') AND ends_with(file_name, '.docx')
    AND length(file_name) > 14
), catalogue AS (
  SELECT DISTINCT uniqid AS product_id FROM loaded WHERE uniqid IS NOT NULL AND uniqid <> ''
)
SELECT coalesce(c.product_id, a.product_id) AS product_id,
       c.product_id IS NOT NULL AS in_catalogue,
       a.product_id IS NOT NULL AS has_warranty
FROM catalogue c FULL OUTER JOIN accepted a ON c.product_id = a.product_id
