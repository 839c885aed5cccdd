-- suspicious_duration_share_by_country: final query over the warehouse CTEs of warehouse.sql.
SELECT l.pais, count(*) AS total, count(*) FILTER (WHERE f.duracao_suspeita) AS suspeitas,
  round(1e2 * count(*) FILTER (WHERE f.duracao_suspeita) / count(*), 2) AS pct
FROM fato_avistamento f JOIN dim_local l USING (sk_local) GROUP BY 1
