-- Reference result of the heavy_hitter_tickers job over the input tables.
WITH t AS (
  SELECT upper(trim(Papel, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ticker FROM bronze_snapshots
), c AS (SELECT ticker, count(*) AS rows_est FROM t WHERE ticker IS NOT NULL AND ticker <> '' GROUP BY ticker)
SELECT * FROM c WHERE rows_est >= 0.01 * (SELECT sum(rows_est) FROM c)
