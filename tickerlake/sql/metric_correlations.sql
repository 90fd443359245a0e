-- Reference result of the metric_correlations job over the input tables.
WITH clean AS (
  SELECT DISTINCT * FROM (
    SELECT
      upper(trim(Papel, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS ticker,
      LOADED_DATE,
      CAST(LOADED_DATE AS DATE) AS date,
      CASE WHEN regexp_full_match(trim(Cotacao), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(Cotacao), '.', ''), ',', '.') AS DOUBLE) END AS Cotacao,
    CASE WHEN regexp_full_match(trim(PL), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(PL), '.', ''), ',', '.') AS DOUBLE) END AS PL,
    CASE WHEN regexp_full_match(trim(PVP), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(PVP), '.', ''), ',', '.') AS DOUBLE) END AS PVP,
    CASE WHEN regexp_full_match(trim(PSR), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(PSR), '.', ''), ',', '.') AS DOUBLE) END AS PSR,
    CASE WHEN regexp_full_match(trim(DivYield), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(DivYield), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS DivYield,
    CASE WHEN regexp_full_match(trim(P_Ativo), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(P_Ativo), '.', ''), ',', '.') AS DOUBLE) END AS P_Ativo,
    CASE WHEN regexp_full_match(trim(P_CapitalGiro), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(P_CapitalGiro), '.', ''), ',', '.') AS DOUBLE) END AS P_CapitalGiro,
    CASE WHEN regexp_full_match(trim(P_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(P_Ebit), '.', ''), ',', '.') AS DOUBLE) END AS P_Ebit,
    CASE WHEN regexp_full_match(trim(P_Ativ_Circ_Liq), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(P_Ativ_Circ_Liq), '.', ''), ',', '.') AS DOUBLE) END AS P_Ativ_Circ_Liq,
    CASE WHEN regexp_full_match(trim(Ev_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(Ev_Ebit), '.', ''), ',', '.') AS DOUBLE) END AS Ev_Ebit,
    CASE WHEN regexp_full_match(trim(Ev_Ebitda), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(Ev_Ebitda), '.', ''), ',', '.') AS DOUBLE) END AS Ev_Ebitda,
    CASE WHEN regexp_full_match(trim(Mrg_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(Mrg_Ebit), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS Mrg_Ebit,
    CASE WHEN regexp_full_match(trim(MrgLiq), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(MrgLiq), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS MrgLiq,
    CASE WHEN regexp_full_match(trim(LiqCorr), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(LiqCorr), '.', ''), ',', '.') AS DOUBLE) END AS LiqCorr,
    CASE WHEN regexp_full_match(trim(ROIC), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(ROIC), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS ROIC,
    CASE WHEN regexp_full_match(trim(ROE), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(ROE), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS ROE,
    CASE WHEN regexp_full_match(trim(Liq2meses), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(Liq2meses), '.', ''), ',', '.') AS DOUBLE) END AS Liq2meses,
    CASE WHEN regexp_full_match(trim(PatrimLiq), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(PatrimLiq), '.', ''), ',', '.') AS DOUBLE) END AS PatrimLiq,
    CASE WHEN regexp_full_match(trim(DivBrutaPatrimonio), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(DivBrutaPatrimonio), '.', ''), ',', '.') AS DOUBLE) END AS DivBrutaPatrimonio,
    CASE WHEN regexp_full_match(trim(CrescReceita5anos), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(CrescReceita5anos), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS CrescReceita5anos
    FROM bronze_snapshots
  ) t
  WHERE ticker IS NOT NULL AND ticker <> '' AND LOADED_DATE IS NOT NULL
),
current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY LOADED_DATE DESC, Cotacao ASC NULLS FIRST, PL ASC NULLS FIRST, PVP ASC NULLS FIRST, PSR ASC NULLS FIRST, DivYield ASC NULLS FIRST, P_Ativo ASC NULLS FIRST, P_CapitalGiro ASC NULLS FIRST, P_Ebit ASC NULLS FIRST, P_Ativ_Circ_Liq ASC NULLS FIRST, Ev_Ebit ASC NULLS FIRST, Ev_Ebitda ASC NULLS FIRST, Mrg_Ebit ASC NULLS FIRST, MrgLiq ASC NULLS FIRST, LiqCorr ASC NULLS FIRST, ROIC ASC NULLS FIRST, ROE ASC NULLS FIRST, Liq2meses ASC NULLS FIRST, PatrimLiq ASC NULLS FIRST, DivBrutaPatrimonio ASC NULLS FIRST, CrescReceita5anos ASC NULLS FIRST) AS _rn
    FROM clean
  ) t WHERE _rn = 1
)
SELECT 'Cotacao' AS metric_a, 'PL' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND PL IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND PL IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE PL IS NOT NULL) > 0 AND var_pop(PL) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, PL) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'PVP' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND PVP IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND PVP IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE PVP IS NOT NULL) > 0 AND var_pop(PVP) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, PVP) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'PSR' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND PSR IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND PSR IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE PSR IS NOT NULL) > 0 AND var_pop(PSR) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, PSR) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'DivYield' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND DivYield IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND DivYield IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE DivYield IS NOT NULL) > 0 AND var_pop(DivYield) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, DivYield) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'P_Ativo' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_Ativo IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_Ativo IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE P_Ativo IS NOT NULL) > 0 AND var_pop(P_Ativo) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, P_Ativo) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'P_CapitalGiro' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_CapitalGiro IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_CapitalGiro IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 AND var_pop(P_CapitalGiro) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, P_CapitalGiro) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, ROIC) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, ROE) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'Cotacao' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE Cotacao IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Cotacao IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(Cotacao) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE Cotacao IS NOT NULL) > 0 THEN corr(Cotacao, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'PVP' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND PVP IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND PVP IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE PVP IS NOT NULL) > 0 AND var_pop(PVP) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, PVP) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'PSR' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND PSR IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND PSR IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE PSR IS NOT NULL) > 0 AND var_pop(PSR) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, PSR) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'DivYield' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND DivYield IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND DivYield IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE DivYield IS NOT NULL) > 0 AND var_pop(DivYield) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, DivYield) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'P_Ativo' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND P_Ativo IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND P_Ativo IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE P_Ativo IS NOT NULL) > 0 AND var_pop(P_Ativo) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, P_Ativo) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'P_CapitalGiro' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND P_CapitalGiro IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND P_CapitalGiro IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 AND var_pop(P_CapitalGiro) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, P_CapitalGiro) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, ROIC) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, ROE) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'PL' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE PL IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PL IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(PL) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE PL IS NOT NULL) > 0 THEN corr(PL, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'PSR' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND PSR IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND PSR IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE PSR IS NOT NULL) > 0 AND var_pop(PSR) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, PSR) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'DivYield' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND DivYield IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND DivYield IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE DivYield IS NOT NULL) > 0 AND var_pop(DivYield) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, DivYield) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'P_Ativo' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND P_Ativo IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND P_Ativo IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE P_Ativo IS NOT NULL) > 0 AND var_pop(P_Ativo) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, P_Ativo) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'P_CapitalGiro' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND P_CapitalGiro IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND P_CapitalGiro IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 AND var_pop(P_CapitalGiro) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, P_CapitalGiro) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, ROIC) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, ROE) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'PVP' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE PVP IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PVP IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(PVP) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE PVP IS NOT NULL) > 0 THEN corr(PVP, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'DivYield' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND DivYield IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND DivYield IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE DivYield IS NOT NULL) > 0 AND var_pop(DivYield) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, DivYield) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'P_Ativo' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND P_Ativo IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND P_Ativo IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE P_Ativo IS NOT NULL) > 0 AND var_pop(P_Ativo) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, P_Ativo) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'P_CapitalGiro' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND P_CapitalGiro IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND P_CapitalGiro IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 AND var_pop(P_CapitalGiro) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, P_CapitalGiro) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, ROIC) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, ROE) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'PSR' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE PSR IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PSR IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(PSR) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE PSR IS NOT NULL) > 0 THEN corr(PSR, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'P_Ativo' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND P_Ativo IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND P_Ativo IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE P_Ativo IS NOT NULL) > 0 AND var_pop(P_Ativo) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, P_Ativo) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'P_CapitalGiro' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND P_CapitalGiro IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND P_CapitalGiro IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 AND var_pop(P_CapitalGiro) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, P_CapitalGiro) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, ROIC) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, ROE) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'DivYield' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE DivYield IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivYield IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(DivYield) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE DivYield IS NOT NULL) > 0 THEN corr(DivYield, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'P_CapitalGiro' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND P_CapitalGiro IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND P_CapitalGiro IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 AND var_pop(P_CapitalGiro) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, P_CapitalGiro) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, ROIC) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, ROE) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'P_Ativo' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE P_Ativo IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativo IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(P_Ativo) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE P_Ativo IS NOT NULL) > 0 THEN corr(P_Ativo, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'P_Ebit' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND P_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND P_Ebit IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE P_Ebit IS NOT NULL) > 0 AND var_pop(P_Ebit) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, P_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, ROIC) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, ROE) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'P_CapitalGiro' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_CapitalGiro IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(P_CapitalGiro) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE P_CapitalGiro IS NOT NULL) > 0 THEN corr(P_CapitalGiro, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'P_Ativ_Circ_Liq' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND P_Ativ_Circ_Liq IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, P_Ativ_Circ_Liq) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, ROIC) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, ROE) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'P_Ebit' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE P_Ebit IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ebit IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(P_Ebit) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE P_Ebit IS NOT NULL) > 0 THEN corr(P_Ebit, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'Ev_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Ev_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Ev_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 AND var_pop(Ev_Ebit) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, Ev_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, ROIC) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, ROE) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'P_Ativ_Circ_Liq' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(P_Ativ_Circ_Liq) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE P_Ativ_Circ_Liq IS NOT NULL) > 0 THEN corr(P_Ativ_Circ_Liq, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'Ev_Ebitda' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND Ev_Ebitda IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND Ev_Ebitda IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 AND var_pop(Ev_Ebitda) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, Ev_Ebitda) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, ROIC) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, ROE) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebit' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebit IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(Ev_Ebit) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE Ev_Ebit IS NOT NULL) > 0 THEN corr(Ev_Ebit, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'Mrg_Ebit' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND Mrg_Ebit IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND Mrg_Ebit IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 AND var_pop(Mrg_Ebit) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, Mrg_Ebit) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, ROIC) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, ROE) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'Ev_Ebitda' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Ev_Ebitda IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(Ev_Ebitda) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE Ev_Ebitda IS NOT NULL) > 0 THEN corr(Ev_Ebitda, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'MrgLiq' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND MrgLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND MrgLiq IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE MrgLiq IS NOT NULL) > 0 AND var_pop(MrgLiq) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, MrgLiq) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, ROIC) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, ROE) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'Mrg_Ebit' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Mrg_Ebit IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(Mrg_Ebit) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE Mrg_Ebit IS NOT NULL) > 0 THEN corr(Mrg_Ebit, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'LiqCorr' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND LiqCorr IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND LiqCorr IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE LiqCorr IS NOT NULL) > 0 AND var_pop(LiqCorr) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, LiqCorr) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, ROIC) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, ROE) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'MrgLiq' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE MrgLiq IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE MrgLiq IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(MrgLiq) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE MrgLiq IS NOT NULL) > 0 THEN corr(MrgLiq, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'LiqCorr' AS metric_a, 'ROIC' AS metric_b, count(*) FILTER (WHERE LiqCorr IS NOT NULL AND ROIC IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE LiqCorr IS NOT NULL AND ROIC IS NOT NULL) >= 3 AND var_pop(LiqCorr) FILTER (WHERE ROIC IS NOT NULL) > 0 AND var_pop(ROIC) FILTER (WHERE LiqCorr IS NOT NULL) > 0 THEN corr(LiqCorr, ROIC) END AS corr FROM current
UNION ALL
SELECT 'LiqCorr' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE LiqCorr IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE LiqCorr IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(LiqCorr) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE LiqCorr IS NOT NULL) > 0 THEN corr(LiqCorr, ROE) END AS corr FROM current
UNION ALL
SELECT 'LiqCorr' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE LiqCorr IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE LiqCorr IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(LiqCorr) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE LiqCorr IS NOT NULL) > 0 THEN corr(LiqCorr, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'LiqCorr' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE LiqCorr IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE LiqCorr IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(LiqCorr) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE LiqCorr IS NOT NULL) > 0 THEN corr(LiqCorr, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'LiqCorr' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE LiqCorr IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE LiqCorr IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(LiqCorr) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE LiqCorr IS NOT NULL) > 0 THEN corr(LiqCorr, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'LiqCorr' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE LiqCorr IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE LiqCorr IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(LiqCorr) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE LiqCorr IS NOT NULL) > 0 THEN corr(LiqCorr, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'ROIC' AS metric_a, 'ROE' AS metric_b, count(*) FILTER (WHERE ROIC IS NOT NULL AND ROE IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROIC IS NOT NULL AND ROE IS NOT NULL) >= 3 AND var_pop(ROIC) FILTER (WHERE ROE IS NOT NULL) > 0 AND var_pop(ROE) FILTER (WHERE ROIC IS NOT NULL) > 0 THEN corr(ROIC, ROE) END AS corr FROM current
UNION ALL
SELECT 'ROIC' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE ROIC IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROIC IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(ROIC) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE ROIC IS NOT NULL) > 0 THEN corr(ROIC, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'ROIC' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE ROIC IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROIC IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(ROIC) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE ROIC IS NOT NULL) > 0 THEN corr(ROIC, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'ROIC' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE ROIC IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROIC IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(ROIC) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE ROIC IS NOT NULL) > 0 THEN corr(ROIC, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'ROIC' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE ROIC IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROIC IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(ROIC) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE ROIC IS NOT NULL) > 0 THEN corr(ROIC, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'ROE' AS metric_a, 'Liq2meses' AS metric_b, count(*) FILTER (WHERE ROE IS NOT NULL AND Liq2meses IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROE IS NOT NULL AND Liq2meses IS NOT NULL) >= 3 AND var_pop(ROE) FILTER (WHERE Liq2meses IS NOT NULL) > 0 AND var_pop(Liq2meses) FILTER (WHERE ROE IS NOT NULL) > 0 THEN corr(ROE, Liq2meses) END AS corr FROM current
UNION ALL
SELECT 'ROE' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE ROE IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROE IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(ROE) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE ROE IS NOT NULL) > 0 THEN corr(ROE, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'ROE' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE ROE IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROE IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(ROE) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE ROE IS NOT NULL) > 0 THEN corr(ROE, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'ROE' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE ROE IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE ROE IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(ROE) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE ROE IS NOT NULL) > 0 THEN corr(ROE, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'Liq2meses' AS metric_a, 'PatrimLiq' AS metric_b, count(*) FILTER (WHERE Liq2meses IS NOT NULL AND PatrimLiq IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Liq2meses IS NOT NULL AND PatrimLiq IS NOT NULL) >= 3 AND var_pop(Liq2meses) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 AND var_pop(PatrimLiq) FILTER (WHERE Liq2meses IS NOT NULL) > 0 THEN corr(Liq2meses, PatrimLiq) END AS corr FROM current
UNION ALL
SELECT 'Liq2meses' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE Liq2meses IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Liq2meses IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(Liq2meses) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE Liq2meses IS NOT NULL) > 0 THEN corr(Liq2meses, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'Liq2meses' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE Liq2meses IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE Liq2meses IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(Liq2meses) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE Liq2meses IS NOT NULL) > 0 THEN corr(Liq2meses, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'PatrimLiq' AS metric_a, 'DivBrutaPatrimonio' AS metric_b, count(*) FILTER (WHERE PatrimLiq IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PatrimLiq IS NOT NULL AND DivBrutaPatrimonio IS NOT NULL) >= 3 AND var_pop(PatrimLiq) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 THEN corr(PatrimLiq, DivBrutaPatrimonio) END AS corr FROM current
UNION ALL
SELECT 'PatrimLiq' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE PatrimLiq IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE PatrimLiq IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(PatrimLiq) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE PatrimLiq IS NOT NULL) > 0 THEN corr(PatrimLiq, CrescReceita5anos) END AS corr FROM current
UNION ALL
SELECT 'DivBrutaPatrimonio' AS metric_a, 'CrescReceita5anos' AS metric_b, count(*) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL AND CrescReceita5anos IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL AND CrescReceita5anos IS NOT NULL) >= 3 AND var_pop(DivBrutaPatrimonio) FILTER (WHERE CrescReceita5anos IS NOT NULL) > 0 AND var_pop(CrescReceita5anos) FILTER (WHERE DivBrutaPatrimonio IS NOT NULL) > 0 THEN corr(DivBrutaPatrimonio, CrescReceita5anos) END AS corr FROM current
