-- Reference result of the warehouse_duplicates_report job over the input tables.
WITH r AS (SELECT fk_empresas, cod_listagem, date, LOADED_DATE, silver_timestamp, Papel, Cotacao, PL, PVP, PSR, DivYield, P_Ativo, P_CapitalGiro, P_Ebit, P_Ativ_Circ_Liq, Ev_Ebit, Ev_Ebitda, Mrg_Ebit, MrgLiq, LiqCorr, ROIC, ROE, Liq2meses, PatrimLiq, DivBrutaPatrimonio, CrescReceita5anos, count(*) AS n FROM warehouse_facts GROUP BY ALL)
SELECT Papel, LOADED_DATE, fk_empresas, sum(n) AS rows, count(*) AS distinct_rows
FROM r GROUP BY Papel, LOADED_DATE, fk_empresas HAVING sum(n) > 1
