-- rolling_12_month_trend: final query over the warehouse CTEs of warehouse.sql.
, m AS (SELECT t.ano * 12 + t.mes - 1 AS k, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) GROUP BY 1),
s AS (SELECT k FROM range((SELECT min(k) FROM m), (SELECT max(k) FROM m) + 1) r(k)),
x AS (SELECT s.k, COALESCE(m.qtd, 0) AS qtd FROM s LEFT JOIN m USING (k))
SELECT CAST(k // 12 AS INTEGER) AS ano, CAST(k % 12 + 1 AS INTEGER) AS mes, qtd,
  CASE WHEN row_number() OVER (ORDER BY k) >= 12 THEN avg(qtd) OVER (ORDER BY k ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS media_12m
FROM x
