-- The distinct accepted rows whose id is present and stands for one version.
-- uses: csv_rows
SELECT *, NULL::TIMESTAMP AS loaded_ts
FROM (SELECT DISTINCT * FROM csv_rows WHERE own_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY feed, own_id) = 1
