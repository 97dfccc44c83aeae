-- State of every live product: its highest-version change, unless that change is a delete.
SELECT uniqid, version, changed_at, product_title, product_description, price, stock_availability, embedding
FROM (
  SELECT *, row_number() OVER (PARTITION BY uniqid ORDER BY version DESC) AS rn FROM catalogue_changes
) WHERE rn = 1 AND change_type <> 'delete'
