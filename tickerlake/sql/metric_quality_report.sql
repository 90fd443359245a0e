-- Reference result of the metric_quality_report job over the input tables.
WITH cells AS (
SELECT CAST(LOADED_DATE AS DATE) AS date, 'Cotacao' AS metric, CASE WHEN Cotacao IS NULL OR lower(trim(Cotacao)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(Cotacao), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'PL' AS metric, CASE WHEN PL IS NULL OR lower(trim(PL)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(PL), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'PVP' AS metric, CASE WHEN PVP IS NULL OR lower(trim(PVP)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(PVP), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'PSR' AS metric, CASE WHEN PSR IS NULL OR lower(trim(PSR)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(PSR), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'DivYield' AS metric, CASE WHEN DivYield IS NULL OR lower(trim(DivYield)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(DivYield), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'P_Ativo' AS metric, CASE WHEN P_Ativo IS NULL OR lower(trim(P_Ativo)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(P_Ativo), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'P_CapitalGiro' AS metric, CASE WHEN P_CapitalGiro IS NULL OR lower(trim(P_CapitalGiro)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(P_CapitalGiro), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'P_Ebit' AS metric, CASE WHEN P_Ebit IS NULL OR lower(trim(P_Ebit)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(P_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'P_Ativ_Circ_Liq' AS metric, CASE WHEN P_Ativ_Circ_Liq IS NULL OR lower(trim(P_Ativ_Circ_Liq)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(P_Ativ_Circ_Liq), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'Ev_Ebit' AS metric, CASE WHEN Ev_Ebit IS NULL OR lower(trim(Ev_Ebit)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(Ev_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'Ev_Ebitda' AS metric, CASE WHEN Ev_Ebitda IS NULL OR lower(trim(Ev_Ebitda)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(Ev_Ebitda), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'Mrg_Ebit' AS metric, CASE WHEN Mrg_Ebit IS NULL OR lower(trim(Mrg_Ebit)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(Mrg_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'MrgLiq' AS metric, CASE WHEN MrgLiq IS NULL OR lower(trim(MrgLiq)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(MrgLiq), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'LiqCorr' AS metric, CASE WHEN LiqCorr IS NULL OR lower(trim(LiqCorr)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(LiqCorr), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'ROIC' AS metric, CASE WHEN ROIC IS NULL OR lower(trim(ROIC)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(ROIC), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'ROE' AS metric, CASE WHEN ROE IS NULL OR lower(trim(ROE)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(ROE), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'Liq2meses' AS metric, CASE WHEN Liq2meses IS NULL OR lower(trim(Liq2meses)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(Liq2meses), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'PatrimLiq' AS metric, CASE WHEN PatrimLiq IS NULL OR lower(trim(PatrimLiq)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(PatrimLiq), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'DivBrutaPatrimonio' AS metric, CASE WHEN DivBrutaPatrimonio IS NULL OR lower(trim(DivBrutaPatrimonio)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(DivBrutaPatrimonio), '-?[0-9][0-9.]*(,[0-9]+)?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
UNION ALL
SELECT CAST(LOADED_DATE AS DATE) AS date, 'CrescReceita5anos' AS metric, CASE WHEN CrescReceita5anos IS NULL OR lower(trim(CrescReceita5anos)) IN ('', '-', 'nan') THEN 'missing' WHEN regexp_full_match(trim(CrescReceita5anos), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN 'parsed' ELSE 'malformed' END AS state FROM bronze_snapshots
)
SELECT date, metric, count(*) AS cells,
  count(*) FILTER (WHERE state = 'missing') AS missing,
  count(*) FILTER (WHERE state = 'malformed') AS malformed,
  count(*) FILTER (WHERE state = 'parsed') AS parsed
FROM cells GROUP BY date, metric
