-- Decoded file name, acceptance as a warranty document and the product id it names.
WITH n AS (
  SELECT path,
         CASE WHEN starts_with(path, 'file:/landing/warranty-docs/')
              THEN url_decode(replace(substr(path, length('file:/landing/warranty-docs/') + 1), '+', '%2B')) END AS file_name
  FROM warranty_files
)
SELECT path, file_name,
       coalesce(strpos(file_name, '/') = 0 AND starts_with(file_name, 'Warranty_') AND ends_with(file_name, '.docx')
                AND length(file_name) > 14, FALSE) AS accepted,
       CASE WHEN coalesce(strpos(file_name, '/') = 0 AND starts_with(file_name, 'Warranty_') AND ends_with(file_name, '.docx')
                AND length(file_name) > 14, FALSE)
            THEN substr(file_name, 10, length(file_name) - 14) END AS product_id
FROM n
