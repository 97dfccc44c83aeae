-- Lowest-id row(s) per trimmed query text, NULL ids first, ties kept.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(query_id, ' '), '([+-]?[0-9]+)(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(query_id, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS queryid,
         trim(customer_query, ' ') AS customer_query,
         trim(query_class, ' ') AS query_class
  FROM customer_query_feed
), r AS (
  SELECT *, rank() OVER (PARTITION BY customer_query ORDER BY queryid ASC NULLS FIRST) AS rk FROM t
)
SELECT queryid, customer_query, query_class FROM r WHERE rk = 1
