-- daily_report_spikes: final query over the warehouse CTEs of warehouse.sql.
, d AS (SELECT CAST(t.data_completa AS DATE) AS data, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) GROUP BY 1),
nb AS (SELECT d.data, d.qtd, (SELECT median(COALESCE(d2.qtd, 0)) FROM range(-7, 8) o(k)
          LEFT JOIN d d2 ON d2.data = d.data + CAST(o.k AS INTEGER) WHERE o.k <> 0) AS vizinhanca FROM d)
SELECT data, qtd, CAST(vizinhanca AS DOUBLE) AS vizinhanca, CASE WHEN vizinhanca <> 0 THEN qtd / vizinhanca END AS razao
FROM nb WHERE qtd >= 5 AND qtd >= 3 * vizinhanca
