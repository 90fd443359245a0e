-- Reference result of the distinct_loads job over the input tables.
SELECT LOADED_DATE, count(*) AS rows, count(DISTINCT Papel) AS tickers
FROM bronze_snapshots GROUP BY LOADED_DATE
