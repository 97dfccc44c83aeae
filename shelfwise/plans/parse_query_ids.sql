-- Every distinct raw query id text read as an integer id and as a rounded whole number.
SELECT query_id,
       CASE WHEN regexp_full_match(trim(query_id, ' '), '([+-]?[0-9]+)(\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(trim(query_id, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS id_int,
       CASE WHEN regexp_full_match(trim(query_id, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(round(TRY_CAST(trim(query_id, ' ') AS DOUBLE)) AS DECIMAL(10,0)) END AS id_numeric,
       count(*) AS occurrences
FROM customer_query_feed
GROUP BY query_id
