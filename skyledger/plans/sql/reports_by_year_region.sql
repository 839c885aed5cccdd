-- reports_by_year_region: final query over the warehouse CTEs of warehouse.sql.
, c AS (SELECT t.ano, l.regiao, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) JOIN dim_local l USING (sk_local) GROUP BY 1, 2)
SELECT ano, regiao, qtd, round(1e2 * qtd / sum(qtd) OVER (PARTITION BY ano), 2) AS pct_do_ano FROM c
