-- Reference result of the calendar_gap_report job over the input tables.
SELECT CAST(LOADED_DATE AS DATE) AS date, count(*) AS rows FROM bronze_snapshots
WHERE LOADED_DATE IS NOT NULL AND CAST(LOADED_DATE AS DATE) NOT IN (SELECT data FROM dim_calendario WHERE data IS NOT NULL)
GROUP BY 1
