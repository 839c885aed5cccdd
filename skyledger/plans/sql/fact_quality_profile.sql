-- fact_quality_profile: final query over the warehouse CTEs of warehouse.sql.
, m AS (SELECT CAST(count(*) AS DOUBLE) AS total_registros,
  round(1e2 * count(sk_aeroporto) / nullif(count(*), 0), 1) AS pct_com_aeroporto,
  round(1e2 * count(sk_interesse_cultural) / nullif(count(*), 0), 1) AS pct_com_interesse,
  round(1e2 * count(duracao_segundos) / nullif(count(*), 0), 1) AS pct_com_duracao,
  round(1e2 * count(lag_reporte_dias) / nullif(count(*), 0), 1) AS pct_com_lag,
  round(avg(duracao_segundos), 0) AS media_duracao_s, round(quantile_cont(duracao_segundos, 0.5), 0) AS mediana_duracao_s,
  CAST(count(*) FILTER (WHERE lag_reporte_dias < 0) AS DOUBLE) AS lag_negativo,
  CAST(count(*) FILTER (WHERE duracao_segundos > 86400) AS DOUBLE) AS duracao_acima_1dia FROM fato_avistamento)
SELECT metrica, CAST(valor AS DOUBLE) AS valor FROM m UNPIVOT INCLUDE NULLS (valor FOR metrica IN (COLUMNS(*)))
