-- Reference result of the unmatched_tickers_report job over the input tables.
SELECT Papel, count(*) AS rows, min(LOADED_DATE) AS first_load, max(LOADED_DATE) AS last_load
FROM bronze_snapshots b
WHERE NOT EXISTS (SELECT 1 FROM dim_empresas e WHERE e.ticker = b.Papel)
GROUP BY Papel
