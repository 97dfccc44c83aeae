-- Cleaned titles and descriptions with word counts and the three-word guard.
WITH t AS (
  SELECT trim(uniqid, ' ') AS uniqid, trim(product_title, ' ') AS t, trim(product_description, ' ') AS d
  FROM product_feed WHERE corrupt_record IS NULL
), w AS (
  SELECT uniqid, t, d,
    list_filter(regexp_split_to_array(regexp_replace(regexp_replace(t, '[0-9®™°]', '', 'g'),
        '[^\pL\pN_\pZ\t-\r\x{1c}-\x{1f}\x{85}]', '', 'g'), '[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+'), lambda x: length(x) >= 3) AS tw,
    list_filter(regexp_split_to_array(regexp_replace(regexp_replace(d, '[0-9®™°]', '', 'g'),
        '[^\pL\pN_\pZ\t-\r\x{1c}-\x{1f}\x{85}]', '', 'g'), '[\pZ\t-\r\x{1c}-\x{1f}\x{85}]+'), lambda x: length(x) >= 3) AS dw
  FROM t
)
SELECT uniqid,
       array_to_string(tw, ' ') AS title_clean,
       coalesce(len(tw), 0)::INTEGER AS title_words,
       coalesce(len(tw) >= 3, FALSE) AS title_guard,
       array_to_string(dw, ' ') AS description_clean,
       coalesce(len(dw), 0)::INTEGER AS description_words,
       coalesce(len(dw) >= 3, FALSE) AS description_guard
FROM w
