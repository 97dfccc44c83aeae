-- Records set aside because they had too few or too many fields.
SELECT source_file, corrupt_record FROM product_feed WHERE corrupt_record IS NOT NULL
