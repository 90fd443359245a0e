-- Reference result of the export_day job over the input tables.
SELECT fk_empresas, cod_listagem, date, LOADED_DATE, silver_timestamp, Papel, Cotacao, PL, PVP, PSR, DivYield, P_Ativo, P_CapitalGiro, P_Ebit, P_Ativ_Circ_Liq, Ev_Ebit, Ev_Ebitda, Mrg_Ebit, MrgLiq, LiqCorr, ROIC, ROE, Liq2meses, PatrimLiq, DivBrutaPatrimonio, CrescReceita5anos FROM warehouse_facts
WHERE date >= (SELECT max(date) FROM warehouse_facts)
