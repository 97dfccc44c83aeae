-- Records read, malformed and loaded per export file.
SELECT source_file,
       count(*) AS rows_read,
       count(corrupt_record) AS rows_malformed,
       count(*) - count(corrupt_record) AS rows_loaded
FROM product_feed
GROUP BY source_file
