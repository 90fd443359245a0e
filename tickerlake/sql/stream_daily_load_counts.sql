-- Reference result of the stream_daily_load_counts job over the input tables.
SELECT CAST(CAST(LOADED_DATE AS DATE) AS TIMESTAMP) AS window_start,
  CAST(CAST(LOADED_DATE AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
  count(*) AS rows, count(DISTINCT LOADED_DATE) AS loads, count(DISTINCT Papel) AS tickers
FROM bronze_snapshots WHERE LOADED_DATE IS NOT NULL GROUP BY 1, 2
