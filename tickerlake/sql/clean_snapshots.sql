-- Reference result of the clean_snapshots job over the input tables.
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
)
SELECT * FROM clean
