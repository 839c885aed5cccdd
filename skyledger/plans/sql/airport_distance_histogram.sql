-- airport_distance_histogram: final query over the warehouse CTEs of warehouse.sql.
, v AS (SELECT a.distancia_km AS x FROM fato_avistamento f JOIN dim_aeroporto a USING (sk_aeroporto) WHERE a.distancia_km <= 200),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 50) AS inicio,
                CASE WHEN i = 50 THEN hi ELSE lo + i * ((hi - lo) / 50) END AS fim FROM b, range(1, 51) t(i) WHERE n > 0)
SELECT bins.bin, bins.inicio, bins.fim,
  (SELECT count(*) FROM v WHERE v.x >= bins.inicio AND (v.x < bins.fim OR (bins.bin = 50 AND v.x <= bins.fim))) AS qtd
FROM bins
