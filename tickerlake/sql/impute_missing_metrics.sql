-- Reference result of the impute_missing_metrics job over the input tables.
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
daily AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY LOADED_DATE DESC, Cotacao ASC NULLS FIRST, PL ASC NULLS FIRST, PVP ASC NULLS FIRST, PSR ASC NULLS FIRST, DivYield ASC NULLS FIRST, P_Ativo ASC NULLS FIRST, P_CapitalGiro ASC NULLS FIRST, P_Ebit ASC NULLS FIRST, P_Ativ_Circ_Liq ASC NULLS FIRST, Ev_Ebit ASC NULLS FIRST, Ev_Ebitda ASC NULLS FIRST, Mrg_Ebit ASC NULLS FIRST, MrgLiq ASC NULLS FIRST, LiqCorr ASC NULLS FIRST, ROIC ASC NULLS FIRST, ROE ASC NULLS FIRST, Liq2meses ASC NULLS FIRST, PatrimLiq ASC NULLS FIRST, DivBrutaPatrimonio ASC NULLS FIRST, CrescReceita5anos ASC NULLS FIRST) AS _rn
    FROM clean
  ) t WHERE _rn = 1
),
fills AS (SELECT date, median(Cotacao) AS f_Cotacao, median(PL) AS f_PL, median(PVP) AS f_PVP, median(PSR) AS f_PSR, median(DivYield) AS f_DivYield, median(P_Ativo) AS f_P_Ativo, median(P_CapitalGiro) AS f_P_CapitalGiro, median(P_Ebit) AS f_P_Ebit, median(P_Ativ_Circ_Liq) AS f_P_Ativ_Circ_Liq, median(Ev_Ebit) AS f_Ev_Ebit, median(Ev_Ebitda) AS f_Ev_Ebitda, median(Mrg_Ebit) AS f_Mrg_Ebit, median(MrgLiq) AS f_MrgLiq, median(LiqCorr) AS f_LiqCorr, median(ROIC) AS f_ROIC, median(ROE) AS f_ROE, median(Liq2meses) AS f_Liq2meses, median(PatrimLiq) AS f_PatrimLiq, median(DivBrutaPatrimonio) AS f_DivBrutaPatrimonio, median(CrescReceita5anos) AS f_CrescReceita5anos FROM daily GROUP BY date)
SELECT d.ticker, d.date, coalesce(d.Cotacao, f.f_Cotacao) AS Cotacao, coalesce(d.PL, f.f_PL) AS PL, coalesce(d.PVP, f.f_PVP) AS PVP, coalesce(d.PSR, f.f_PSR) AS PSR, coalesce(d.DivYield, f.f_DivYield) AS DivYield, coalesce(d.P_Ativo, f.f_P_Ativo) AS P_Ativo, coalesce(d.P_CapitalGiro, f.f_P_CapitalGiro) AS P_CapitalGiro, coalesce(d.P_Ebit, f.f_P_Ebit) AS P_Ebit, coalesce(d.P_Ativ_Circ_Liq, f.f_P_Ativ_Circ_Liq) AS P_Ativ_Circ_Liq, coalesce(d.Ev_Ebit, f.f_Ev_Ebit) AS Ev_Ebit, coalesce(d.Ev_Ebitda, f.f_Ev_Ebitda) AS Ev_Ebitda, coalesce(d.Mrg_Ebit, f.f_Mrg_Ebit) AS Mrg_Ebit, coalesce(d.MrgLiq, f.f_MrgLiq) AS MrgLiq, coalesce(d.LiqCorr, f.f_LiqCorr) AS LiqCorr, coalesce(d.ROIC, f.f_ROIC) AS ROIC, coalesce(d.ROE, f.f_ROE) AS ROE, coalesce(d.Liq2meses, f.f_Liq2meses) AS Liq2meses, coalesce(d.PatrimLiq, f.f_PatrimLiq) AS PatrimLiq, coalesce(d.DivBrutaPatrimonio, f.f_DivBrutaPatrimonio) AS DivBrutaPatrimonio, coalesce(d.CrescReceita5anos, f.f_CrescReceita5anos) AS CrescReceita5anos,
  CAST(CAST(d.Cotacao IS NULL AND f.f_Cotacao IS NOT NULL AS INTEGER) + CAST(d.PL IS NULL AND f.f_PL IS NOT NULL AS INTEGER) + CAST(d.PVP IS NULL AND f.f_PVP IS NOT NULL AS INTEGER) + CAST(d.PSR IS NULL AND f.f_PSR IS NOT NULL AS INTEGER) + CAST(d.DivYield IS NULL AND f.f_DivYield IS NOT NULL AS INTEGER) + CAST(d.P_Ativo IS NULL AND f.f_P_Ativo IS NOT NULL AS INTEGER) + CAST(d.P_CapitalGiro IS NULL AND f.f_P_CapitalGiro IS NOT NULL AS INTEGER) + CAST(d.P_Ebit IS NULL AND f.f_P_Ebit IS NOT NULL AS INTEGER) + CAST(d.P_Ativ_Circ_Liq IS NULL AND f.f_P_Ativ_Circ_Liq IS NOT NULL AS INTEGER) + CAST(d.Ev_Ebit IS NULL AND f.f_Ev_Ebit IS NOT NULL AS INTEGER) + CAST(d.Ev_Ebitda IS NULL AND f.f_Ev_Ebitda IS NOT NULL AS INTEGER) + CAST(d.Mrg_Ebit IS NULL AND f.f_Mrg_Ebit IS NOT NULL AS INTEGER) + CAST(d.MrgLiq IS NULL AND f.f_MrgLiq IS NOT NULL AS INTEGER) + CAST(d.LiqCorr IS NULL AND f.f_LiqCorr IS NOT NULL AS INTEGER) + CAST(d.ROIC IS NULL AND f.f_ROIC IS NOT NULL AS INTEGER) + CAST(d.ROE IS NULL AND f.f_ROE IS NOT NULL AS INTEGER) + CAST(d.Liq2meses IS NULL AND f.f_Liq2meses IS NOT NULL AS INTEGER) + CAST(d.PatrimLiq IS NULL AND f.f_PatrimLiq IS NOT NULL AS INTEGER) + CAST(d.DivBrutaPatrimonio IS NULL AND f.f_DivBrutaPatrimonio IS NOT NULL AS INTEGER) + CAST(d.CrescReceita5anos IS NULL AND f.f_CrescReceita5anos IS NOT NULL AS INTEGER) AS INTEGER) AS imputed
FROM daily d LEFT JOIN fills f USING (date)
