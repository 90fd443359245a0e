-- Reference result of the previous_load job over the input tables.
SELECT coalesce(min(LOADED_DATE), TIMESTAMP '1900-01-01 00:00:00') AS previous_load FROM (
  SELECT DISTINCT LOADED_DATE FROM bronze_snapshots
  WHERE LOADED_DATE IS NOT NULL ORDER BY LOADED_DATE DESC LIMIT 2
) t
