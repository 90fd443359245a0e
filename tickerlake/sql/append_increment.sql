-- Reference result of the append_increment job over the input tables.
WITH silver AS (
  SELECT
    coalesce(e.pk_empresas, 999999)::BIGINT AS fk_empresas,
    e.cod_listagem,
    CAST(b.LOADED_DATE AS DATE) AS date,
    b.LOADED_DATE,
    TIMESTAMP '2025-01-01 00:00:00' AS silver_timestamp,
    b.Papel,
    CASE WHEN regexp_full_match(trim(b.Cotacao), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.Cotacao), '.', ''), ',', '.') AS DOUBLE) END AS Cotacao,
    CASE WHEN regexp_full_match(trim(b.PL), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.PL), '.', ''), ',', '.') AS DOUBLE) END AS PL,
    CASE WHEN regexp_full_match(trim(b.PVP), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.PVP), '.', ''), ',', '.') AS DOUBLE) END AS PVP,
    CASE WHEN regexp_full_match(trim(b.PSR), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.PSR), '.', ''), ',', '.') AS DOUBLE) END AS PSR,
    CASE WHEN regexp_full_match(trim(b.DivYield), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(b.DivYield), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS DivYield,
    CASE WHEN regexp_full_match(trim(b.P_Ativo), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.P_Ativo), '.', ''), ',', '.') AS DOUBLE) END AS P_Ativo,
    CASE WHEN regexp_full_match(trim(b.P_CapitalGiro), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.P_CapitalGiro), '.', ''), ',', '.') AS DOUBLE) END AS P_CapitalGiro,
    CASE WHEN regexp_full_match(trim(b.P_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.P_Ebit), '.', ''), ',', '.') AS DOUBLE) END AS P_Ebit,
    CASE WHEN regexp_full_match(trim(b.P_Ativ_Circ_Liq), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.P_Ativ_Circ_Liq), '.', ''), ',', '.') AS DOUBLE) END AS P_Ativ_Circ_Liq,
    CASE WHEN regexp_full_match(trim(b.Ev_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.Ev_Ebit), '.', ''), ',', '.') AS DOUBLE) END AS Ev_Ebit,
    CASE WHEN regexp_full_match(trim(b.Ev_Ebitda), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.Ev_Ebitda), '.', ''), ',', '.') AS DOUBLE) END AS Ev_Ebitda,
    CASE WHEN regexp_full_match(trim(b.Mrg_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(b.Mrg_Ebit), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS Mrg_Ebit,
    CASE WHEN regexp_full_match(trim(b.MrgLiq), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(b.MrgLiq), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS MrgLiq,
    CASE WHEN regexp_full_match(trim(b.LiqCorr), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.LiqCorr), '.', ''), ',', '.') AS DOUBLE) END AS LiqCorr,
    CASE WHEN regexp_full_match(trim(b.ROIC), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(b.ROIC), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS ROIC,
    CASE WHEN regexp_full_match(trim(b.ROE), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(b.ROE), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS ROE,
    CASE WHEN regexp_full_match(trim(b.Liq2meses), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.Liq2meses), '.', ''), ',', '.') AS DOUBLE) END AS Liq2meses,
    CASE WHEN regexp_full_match(trim(b.PatrimLiq), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.PatrimLiq), '.', ''), ',', '.') AS DOUBLE) END AS PatrimLiq,
    CASE WHEN regexp_full_match(trim(b.DivBrutaPatrimonio), '-?[0-9][0-9.]*(,[0-9]+)?') THEN CAST(replace(replace(trim(b.DivBrutaPatrimonio), '.', ''), ',', '.') AS DOUBLE) END AS DivBrutaPatrimonio,
    CASE WHEN regexp_full_match(trim(b.CrescReceita5anos), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(b.CrescReceita5anos), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END AS CrescReceita5anos
  FROM bronze_snapshots b
  LEFT JOIN dim_empresas e ON b.Papel = e.ticker
)
SELECT fk_empresas, cod_listagem, date, LOADED_DATE, silver_timestamp, Papel, Cotacao, PL, PVP, PSR, DivYield, P_Ativo, P_CapitalGiro, P_Ebit, P_Ativ_Circ_Liq, Ev_Ebit, Ev_Ebitda, Mrg_Ebit, MrgLiq, LiqCorr, ROIC, ROE, Liq2meses, PatrimLiq, DivBrutaPatrimonio, CrescReceita5anos FROM warehouse_facts
UNION ALL
SELECT * FROM silver
WHERE LOADED_DATE > (SELECT coalesce(max(LOADED_DATE), TIMESTAMP '1900-01-01 00:00:00') FROM warehouse_facts)
