-- One row per trimmed query text with its lowest id (NULL first); the class is checked loosely.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(query_id, ' '), '([+-]?[0-9]+)(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(query_id, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS queryid,
         trim(customer_query, ' ') AS customer_query,
         trim(query_class, ' ') AS query_class
  FROM customer_query_feed
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_query
                               ORDER BY queryid ASC NULLS FIRST, query_class ASC NULLS FIRST) AS rn
  FROM t
)
SELECT customer_query, queryid, query_class FROM r WHERE rn = 1
