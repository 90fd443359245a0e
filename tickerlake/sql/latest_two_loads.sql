-- Reference result of the latest_two_loads job over the input tables.
SELECT DISTINCT LOADED_DATE FROM bronze_snapshots
WHERE LOADED_DATE IS NOT NULL ORDER BY LOADED_DATE DESC LIMIT 2
