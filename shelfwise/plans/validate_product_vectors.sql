-- Status of every stored vector row: the first rule that applies.
WITH loaded AS (
  SELECT trim(uniqid, ' ') AS uniqid,
         CAST(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS export_date
  FROM product_feed WHERE corrupt_record IS NULL
), current_ids AS (
  SELECT DISTINCT uniqid FROM loaded WHERE uniqid IS NOT NULL AND uniqid <> ''
), newest AS (
  SELECT uniqid, max(embedded_at) AS newest FROM product_vectors
  WHERE vector IS NOT NULL AND len(vector) = 1024 GROUP BY uniqid
)
SELECT v.uniqid, v.model, v.embedded_at,
  CASE WHEN v.vector IS NULL THEN 'null_vector'
       WHEN len(v.vector) <> 1024 THEN 'wrong_dimension'
       WHEN c.uniqid IS NULL THEN 'unknown_product'
       WHEN n.newest > v.embedded_at THEN 'superseded'
       ELSE 'ok' END AS status
FROM product_vectors v
LEFT JOIN current_ids c ON v.uniqid = c.uniqid
LEFT JOIN newest n ON v.uniqid = n.uniqid
