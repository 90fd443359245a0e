-- Reference result of the compact_exports job over the input tables.
WITH obj AS (
  SELECT object_key, string_split(body, chr(10)) AS lines FROM export_objects
  WHERE starts_with(object_key, 'raw-data/fato_acoes_')
),
ln AS (
  SELECT list_transform(string_split(lines[1], ';'), lambda x: trim(x)) AS names, unnest(lines[2:]) AS line FROM obj
),
raw AS (
  SELECT CASE WHEN list_position(names, 'fk_empresas') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'fk_empresas')], '') END AS r_fk_empresas, CASE WHEN list_position(names, 'cod_listagem') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'cod_listagem')], '') END AS r_cod_listagem, CASE WHEN list_position(names, 'date') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'date')], '') END AS r_date, CASE WHEN list_position(names, 'LOADED_DATE') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'LOADED_DATE')], '') END AS r_LOADED_DATE, CASE WHEN list_position(names, 'silver_timestamp') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'silver_timestamp')], '') END AS r_silver_timestamp, CASE WHEN list_position(names, 'Papel') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'Papel')], '') END AS r_Papel, CASE WHEN list_position(names, 'Cotacao') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'Cotacao')], '') END AS r_Cotacao, CASE WHEN list_position(names, 'PL') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'PL')], '') END AS r_PL, CASE WHEN list_position(names, 'PVP') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'PVP')], '') END AS r_PVP, CASE WHEN list_position(names, 'PSR') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'PSR')], '') END AS r_PSR, CASE WHEN list_position(names, 'DivYield') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'DivYield')], '') END AS r_DivYield, CASE WHEN list_position(names, 'P_Ativo') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'P_Ativo')], '') END AS r_P_Ativo, CASE WHEN list_position(names, 'P_CapitalGiro') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'P_CapitalGiro')], '') END AS r_P_CapitalGiro, CASE WHEN list_position(names, 'P_Ebit') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'P_Ebit')], '') END AS r_P_Ebit, CASE WHEN list_position(names, 'P_Ativ_Circ_Liq') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'P_Ativ_Circ_Liq')], '') END AS r_P_Ativ_Circ_Liq, CASE WHEN list_position(names, 'Ev_Ebit') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'Ev_Ebit')], '') END AS r_Ev_Ebit, CASE WHEN list_position(names, 'Ev_Ebitda') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'Ev_Ebitda')], '') END AS r_Ev_Ebitda, CASE WHEN list_position(names, 'Mrg_Ebit') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'Mrg_Ebit')], '') END AS r_Mrg_Ebit, CASE WHEN list_position(names, 'MrgLiq') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'MrgLiq')], '') END AS r_MrgLiq, CASE WHEN list_position(names, 'LiqCorr') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'LiqCorr')], '') END AS r_LiqCorr, CASE WHEN list_position(names, 'ROIC') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'ROIC')], '') END AS r_ROIC, CASE WHEN list_position(names, 'ROE') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'ROE')], '') END AS r_ROE, CASE WHEN list_position(names, 'Liq2meses') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'Liq2meses')], '') END AS r_Liq2meses, CASE WHEN list_position(names, 'PatrimLiq') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'PatrimLiq')], '') END AS r_PatrimLiq, CASE WHEN list_position(names, 'DivBrutaPatrimonio') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'DivBrutaPatrimonio')], '') END AS r_DivBrutaPatrimonio, CASE WHEN list_position(names, 'CrescReceita5anos') > 0 THEN nullif(string_split(line, chr(59))[list_position(names, 'CrescReceita5anos')], '') END AS r_CrescReceita5anos
  FROM ln WHERE length(line) > 0
),
lake AS (
  SELECT CASE WHEN regexp_full_match(r_fk_empresas, '[+-]?[0-9]+') THEN TRY_CAST(r_fk_empresas AS BIGINT) END AS fk_empresas, r_cod_listagem AS cod_listagem, CASE WHEN regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r_date AS DATE) END AS date, CASE WHEN regexp_full_match(r_LOADED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(r_LOADED_DATE AS TIMESTAMP) END AS LOADED_DATE, CASE WHEN regexp_full_match(r_silver_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(r_silver_timestamp AS TIMESTAMP) END AS silver_timestamp, r_Papel AS Papel, CASE WHEN regexp_full_match(r_Cotacao, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Cotacao AS DOUBLE) END AS Cotacao, CASE WHEN regexp_full_match(r_PL, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PL AS DOUBLE) END AS PL, CASE WHEN regexp_full_match(r_PVP, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PVP AS DOUBLE) END AS PVP, CASE WHEN regexp_full_match(r_PSR, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PSR AS DOUBLE) END AS PSR, CASE WHEN regexp_full_match(r_DivYield, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_DivYield AS DOUBLE) END AS DivYield, CASE WHEN regexp_full_match(r_P_Ativo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_Ativo AS DOUBLE) END AS P_Ativo, CASE WHEN regexp_full_match(r_P_CapitalGiro, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_CapitalGiro AS DOUBLE) END AS P_CapitalGiro, CASE WHEN regexp_full_match(r_P_Ebit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_Ebit AS DOUBLE) END AS P_Ebit, CASE WHEN regexp_full_match(r_P_Ativ_Circ_Liq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_Ativ_Circ_Liq AS DOUBLE) END AS P_Ativ_Circ_Liq, CASE WHEN regexp_full_match(r_Ev_Ebit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Ev_Ebit AS DOUBLE) END AS Ev_Ebit, CASE WHEN regexp_full_match(r_Ev_Ebitda, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Ev_Ebitda AS DOUBLE) END AS Ev_Ebitda, CASE WHEN (contains(r_Mrg_Ebit, ',') OR contains(r_Mrg_Ebit, '%')) THEN CASE WHEN regexp_full_match(trim(r_Mrg_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(r_Mrg_Ebit), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END WHEN regexp_full_match(r_Mrg_Ebit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Mrg_Ebit AS DOUBLE) END AS Mrg_Ebit, CASE WHEN regexp_full_match(r_MrgLiq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_MrgLiq AS DOUBLE) END AS MrgLiq, CASE WHEN regexp_full_match(r_LiqCorr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_LiqCorr AS DOUBLE) END AS LiqCorr, CASE WHEN regexp_full_match(r_ROIC, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_ROIC AS DOUBLE) END AS ROIC, CASE WHEN regexp_full_match(r_ROE, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_ROE AS DOUBLE) END AS ROE, CASE WHEN regexp_full_match(r_Liq2meses, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Liq2meses AS DOUBLE) END AS Liq2meses, CASE WHEN regexp_full_match(r_PatrimLiq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PatrimLiq AS DOUBLE) END AS PatrimLiq, CASE WHEN regexp_full_match(r_DivBrutaPatrimonio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_DivBrutaPatrimonio AS DOUBLE) END AS DivBrutaPatrimonio, CASE WHEN regexp_full_match(r_CrescReceita5anos, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_CrescReceita5anos AS DOUBLE) END AS CrescReceita5anos
  FROM raw WHERE (r_fk_empresas IS NULL OR (CASE WHEN regexp_full_match(r_fk_empresas, '[+-]?[0-9]+') THEN TRY_CAST(r_fk_empresas AS BIGINT) END) IS NOT NULL) AND (r_date IS NULL OR (CASE WHEN regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r_date AS DATE) END) IS NOT NULL) AND (r_LOADED_DATE IS NULL OR (CASE WHEN regexp_full_match(r_LOADED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(r_LOADED_DATE AS TIMESTAMP) END) IS NOT NULL) AND (r_silver_timestamp IS NULL OR (CASE WHEN regexp_full_match(r_silver_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(r_silver_timestamp AS TIMESTAMP) END) IS NOT NULL) AND (r_Cotacao IS NULL OR (CASE WHEN regexp_full_match(r_Cotacao, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Cotacao AS DOUBLE) END) IS NOT NULL) AND (r_PL IS NULL OR (CASE WHEN regexp_full_match(r_PL, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PL AS DOUBLE) END) IS NOT NULL) AND (r_PVP IS NULL OR (CASE WHEN regexp_full_match(r_PVP, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PVP AS DOUBLE) END) IS NOT NULL) AND (r_PSR IS NULL OR (CASE WHEN regexp_full_match(r_PSR, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PSR AS DOUBLE) END) IS NOT NULL) AND (r_DivYield IS NULL OR (CASE WHEN regexp_full_match(r_DivYield, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_DivYield AS DOUBLE) END) IS NOT NULL) AND (r_P_Ativo IS NULL OR (CASE WHEN regexp_full_match(r_P_Ativo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_Ativo AS DOUBLE) END) IS NOT NULL) AND (r_P_CapitalGiro IS NULL OR (CASE WHEN regexp_full_match(r_P_CapitalGiro, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_CapitalGiro AS DOUBLE) END) IS NOT NULL) AND (r_P_Ebit IS NULL OR (CASE WHEN regexp_full_match(r_P_Ebit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_Ebit AS DOUBLE) END) IS NOT NULL) AND (r_P_Ativ_Circ_Liq IS NULL OR (CASE WHEN regexp_full_match(r_P_Ativ_Circ_Liq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_P_Ativ_Circ_Liq AS DOUBLE) END) IS NOT NULL) AND (r_Ev_Ebit IS NULL OR (CASE WHEN regexp_full_match(r_Ev_Ebit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Ev_Ebit AS DOUBLE) END) IS NOT NULL) AND (r_Ev_Ebitda IS NULL OR (CASE WHEN regexp_full_match(r_Ev_Ebitda, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Ev_Ebitda AS DOUBLE) END) IS NOT NULL) AND (r_Mrg_Ebit IS NULL OR (CASE WHEN (contains(r_Mrg_Ebit, ',') OR contains(r_Mrg_Ebit, '%')) THEN CASE WHEN regexp_full_match(trim(r_Mrg_Ebit), '-?[0-9][0-9.]*(,[0-9]+)?%?') THEN CAST(replace(replace(replace(trim(r_Mrg_Ebit), '%', ''), '.', ''), ',', '.') AS DOUBLE) / 100 END WHEN regexp_full_match(r_Mrg_Ebit, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Mrg_Ebit AS DOUBLE) END) IS NOT NULL) AND (r_MrgLiq IS NULL OR (CASE WHEN regexp_full_match(r_MrgLiq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_MrgLiq AS DOUBLE) END) IS NOT NULL) AND (r_LiqCorr IS NULL OR (CASE WHEN regexp_full_match(r_LiqCorr, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_LiqCorr AS DOUBLE) END) IS NOT NULL) AND (r_ROIC IS NULL OR (CASE WHEN regexp_full_match(r_ROIC, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_ROIC AS DOUBLE) END) IS NOT NULL) AND (r_ROE IS NULL OR (CASE WHEN regexp_full_match(r_ROE, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_ROE AS DOUBLE) END) IS NOT NULL) AND (r_Liq2meses IS NULL OR (CASE WHEN regexp_full_match(r_Liq2meses, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_Liq2meses AS DOUBLE) END) IS NOT NULL) AND (r_PatrimLiq IS NULL OR (CASE WHEN regexp_full_match(r_PatrimLiq, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_PatrimLiq AS DOUBLE) END) IS NOT NULL) AND (r_DivBrutaPatrimonio IS NULL OR (CASE WHEN regexp_full_match(r_DivBrutaPatrimonio, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_DivBrutaPatrimonio AS DOUBLE) END) IS NOT NULL) AND (r_CrescReceita5anos IS NULL OR (CASE WHEN regexp_full_match(r_CrescReceita5anos, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|nan|-?Infinity|-?inf') THEN TRY_CAST(r_CrescReceita5anos AS DOUBLE) END) IS NOT NULL)
)
SELECT * FROM lake
