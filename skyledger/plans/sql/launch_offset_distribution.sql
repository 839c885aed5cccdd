-- launch_offset_distribution: final query over the warehouse CTEs of warehouse.sql.
, c AS (SELECT CAST(date_diff('day', e.data_lancamento, CAST(t.data_completa AS DATE)) AS INTEGER) AS offset_dias, count(*) AS qtd
  FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) JOIN dim_evento_espacial e USING (sk_evento_espacial) GROUP BY 1)
SELECT CAST(o AS INTEGER) AS offset_dias, COALESCE(c.qtd, 0) AS qtd FROM range(-30, 31) r(o) LEFT JOIN c ON c.offset_dias = o
