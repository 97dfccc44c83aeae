-- Live catalogue states whose embedding has 1024 values: the keys and versions a synced index holds.
SELECT uniqid, version FROM (
  SELECT *, row_number() OVER (PARTITION BY uniqid ORDER BY version DESC) AS rn FROM catalogue_changes
) WHERE rn = 1 AND change_type <> 'delete' AND embedding IS NOT NULL AND len(embedding) = 1024
