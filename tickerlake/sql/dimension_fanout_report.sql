-- Reference result of the dimension_fanout_report job over the input tables.
WITH e AS (SELECT ticker, count(*) AS n FROM dim_empresas WHERE ticker IS NOT NULL GROUP BY ticker),
s AS (SELECT ticker, count(*) AS n FROM dim_stocks WHERE ticker IS NOT NULL GROUP BY ticker),
f AS (SELECT coalesce(e.ticker, s.ticker) AS ticker, coalesce(e.n, 0) AS empresas_rows, coalesce(s.n, 0) AS stocks_rows
      FROM e FULL JOIN s ON e.ticker = s.ticker)
SELECT f.ticker, f.empresas_rows, f.stocks_rows,
  (SELECT count(*) FROM bronze_snapshots b WHERE b.Papel = f.ticker) AS bronze_rows
FROM f WHERE empresas_rows > 1 OR stocks_rows > 1
