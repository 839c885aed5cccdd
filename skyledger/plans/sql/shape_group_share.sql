-- shape_group_share: final query over the warehouse CTEs of warehouse.sql.
SELECT grupo_formato, qtd, round(1e2 * qtd / sum(qtd) OVER (), 1) AS pct FROM (
  SELECT d.grupo_formato, count(*) AS qtd FROM fato_avistamento f JOIN dim_formato d USING (sk_formato) GROUP BY 1)
