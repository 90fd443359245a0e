-- Reference result of the segment_history_scd2 job over the input tables.
WITH v AS (SELECT DISTINCT ticker, cod_listagem, LOADED_DATE FROM dim_stocks),
t AS (SELECT DISTINCT ticker, LOADED_DATE FROM dim_stocks),
n AS (SELECT ticker, LOADED_DATE, lead(LOADED_DATE) OVER (PARTITION BY ticker ORDER BY LOADED_DATE) AS valid_to FROM t)
SELECT v.ticker, v.cod_listagem, v.LOADED_DATE AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM v JOIN n USING (ticker, LOADED_DATE)
