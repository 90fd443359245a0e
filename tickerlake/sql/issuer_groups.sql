-- Reference result of the issuer_groups job over the input tables.
WITH t AS (
  SELECT upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS nt, pk_empresas, cod_listagem FROM dim_empresas WHERE ticker IS NOT NULL
)
SELECT substr(nt, 1, 4) AS root, list_sort(list_distinct(list(nt))) AS tickers,
  count(DISTINCT pk_empresas) AS companies,
  list_sort(list_distinct(list(cod_listagem) FILTER (WHERE cod_listagem IS NOT NULL))) AS segments
FROM t GROUP BY root
