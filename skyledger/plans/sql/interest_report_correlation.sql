-- interest_report_correlation: final query over the warehouse CTEs of warehouse.sql.
, r AS (SELECT strftime(t.data_completa, '%Y%m') AS ano_mes, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) GROUP BY 1),
v AS (SELECT termo, idioma, ano_mes, max(pageviews_mensais) AS pageviews FROM dim_interesse_cultural GROUP BY ALL),
j AS (SELECT v.termo, v.idioma, CAST(v.pageviews AS DOUBLE) AS x, CAST(COALESCE(r.qtd, 0) AS DOUBLE) AS y FROM v LEFT JOIN r USING (ano_mes))
SELECT termo, idioma, count(*) AS meses,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS correlacao
FROM j GROUP BY ALL
