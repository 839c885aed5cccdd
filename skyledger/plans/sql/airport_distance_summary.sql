-- airport_distance_summary: final query over the warehouse CTEs of warehouse.sql.
SELECT count(x) AS contagem, round_even(avg(x), 1) AS media,
  round_even(CASE WHEN count(x) > 1 THEN stddev_samp(x) END, 1) AS desvio, round_even(min(x), 1) AS minimo,
  round_even(quantile_cont(x, 0.25), 1) AS q1, round_even(quantile_cont(x, 0.5), 1) AS mediana,
  round_even(quantile_cont(x, 0.75), 1) AS q3, round_even(max(x), 1) AS maximo
FROM (SELECT a.distancia_km AS x FROM fato_avistamento f JOIN dim_aeroporto a USING (sk_aeroporto) WHERE a.distancia_km <= 200)
