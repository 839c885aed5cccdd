-- year_over_year_by_region: final query over the warehouse CTEs of warehouse.sql.
, y AS (SELECT l.regiao, t.ano, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) JOIN dim_local l USING (sk_local) GROUP BY 1, 2),
sp AS (SELECT regiao, min(ano) AS lo, max(ano) AS hi FROM y GROUP BY 1),
s AS (SELECT regiao, CAST(a AS INTEGER) AS ano FROM sp, range(lo, hi + 1) r(a)),
x AS (SELECT s.regiao, s.ano, COALESCE(y.qtd, 0) AS qtd FROM s LEFT JOIN y USING (regiao, ano)),
z AS (SELECT *, lag(qtd) OVER (PARTITION BY regiao ORDER BY ano) AS qtd_anterior FROM x)
SELECT regiao, ano, qtd, qtd_anterior, CASE WHEN qtd_anterior <> 0 THEN 1e2 * (qtd - qtd_anterior) / qtd_anterior END AS variacao_pct FROM z
