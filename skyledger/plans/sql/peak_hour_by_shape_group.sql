-- peak_hour_by_shape_group: final query over the warehouse CTEs of warehouse.sql.
, h AS (SELECT d.grupo_formato, t.hora, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) JOIN dim_formato d USING (sk_formato) GROUP BY 1, 2)
SELECT grupo_formato, arg_max(hora, (qtd, -hora)) AS hora_pico, max(qtd) AS qtd_pico, CAST(sum(qtd) AS BIGINT) AS total,
  round(1e2 * max(qtd) / sum(qtd), 1) AS pct_pico FROM h GROUP BY 1
