-- monthly_reports_vs_interest: final query over the warehouse CTEs of warehouse.sql.
, r AS (SELECT strftime(t.data_completa, '%Y%m') AS ano_mes, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) GROUP BY 1),
v AS (SELECT ano_mes, CAST(max(pageviews_mensais) AS BIGINT) AS pageviews FROM dim_interesse_cultural
      WHERE termo = 'UFO' AND idioma = 'en' AND plataforma = 'wikipedia' GROUP BY 1)
SELECT COALESCE(r.ano_mes, v.ano_mes) AS ano_mes, COALESCE(r.qtd, 0) AS qtd, v.pageviews FROM r FULL JOIN v ON r.ano_mes = v.ano_mes
