-- Latest valid 1024-value vector per product, ties to the smaller model name.
SELECT uniqid, model, embedded_at, vector FROM (
  SELECT *, row_number() OVER (PARTITION BY uniqid ORDER BY embedded_at DESC, model ASC) AS rn
  FROM product_vectors WHERE vector IS NOT NULL AND len(vector) = 1024
) WHERE rn = 1
