-- Reference result of the backtest_magic_formula job over the input tables.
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
months AS (
  SELECT min(date) AS period_start, lead(min(date)) OVER (ORDER BY min(date)) AS period_end
  FROM daily GROUP BY date_trunc('month', date)
),
snapshots AS (
  SELECT m.period_start, m.period_end, d.* FROM months m JOIN daily d ON d.date <= m.period_start
  WHERE m.period_end IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.period_start, d.ticker ORDER BY d.date DESC) = 1
),
returns AS (
  SELECT s.*,
    (SELECT arg_max(Cotacao, date) FROM daily x WHERE x.ticker = s.ticker AND x.date <= s.period_start AND x.Cotacao IS NOT NULL) AS price,
    (SELECT arg_max(Cotacao, date) FROM daily x WHERE x.ticker = s.ticker AND x.date <= s.period_end AND x.Cotacao IS NOT NULL) AS later
  FROM snapshots s
),
panel AS (SELECT *, CASE WHEN price > 0 THEN later / price - 1 END AS change FROM returns),
ranked AS (
  SELECT period_start, ticker,
    rank() OVER (PARTITION BY period_start ORDER BY Ev_Ebit) + rank() OVER (PARTITION BY period_start ORDER BY ROIC DESC) AS score
  FROM panel WHERE Ev_Ebit > 0 AND ROIC IS NOT NULL AND Liq2meses >= 0
),
picks AS (
  SELECT period_start, ticker FROM ranked
  WHERE (SELECT count(*) FROM ranked r WHERE r.period_start = ranked.period_start AND r.score < ranked.score) < 30
),
periods AS (
  SELECT p.period_start, p.period_end, count(p.change) FILTER (k.ticker IS NOT NULL) AS holdings,
    coalesce(avg(p.change) FILTER (k.ticker IS NOT NULL), 0) AS period_return, coalesce(avg(p.change), 0) AS market_return
  FROM panel p LEFT JOIN picks k ON k.period_start = p.period_start AND k.ticker = p.ticker
  GROUP BY p.period_start, p.period_end
)
SELECT *, product(1 + period_return) OVER (ORDER BY period_start) AS value FROM periods
