-- hotspot_cells_by_decade: final query over the warehouse CTEs of warehouse.sql.
, c AS (SELECT CAST(t.ano // 10 * 10 AS INTEGER) AS decada, round(f.latitude, 0) AS lat_r, round(f.longitude, 0) AS lon_r, count(*) AS qtd
  FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL GROUP BY 1, 2, 3)
SELECT decada, CAST(posicao AS INTEGER) AS posicao, lat_r, lon_r, qtd FROM (
  SELECT *, row_number() OVER (PARTITION BY decada ORDER BY qtd DESC, lat_r, lon_r) AS posicao FROM c) WHERE posicao <= 10
