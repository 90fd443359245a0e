-- Reference result of the skipped_loads_report job over the input tables.
WITH mark AS (SELECT max(LOADED_DATE) AS m FROM warehouse_facts),
b AS (SELECT Papel, LOADED_DATE FROM bronze_snapshots WHERE Papel IS NOT NULL AND LOADED_DATE <= (SELECT m FROM mark)),
miss AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM warehouse_facts w WHERE w.Papel = b.Papel AND w.LOADED_DATE = b.LOADED_DATE))
SELECT LOADED_DATE, count(*) AS missing_rows, count(DISTINCT Papel) AS missing_tickers FROM miss GROUP BY LOADED_DATE
