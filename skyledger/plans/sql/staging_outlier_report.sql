-- staging_outlier_report: final query over the warehouse CTEs of warehouse.sql.
SELECT count(*) AS linhas_lidas, count(data_completa) AS linhas_mantidas,
  count(*) FILTER (WHERE duracao_suspeita) AS duracao_suspeita, count(*) FILTER (WHERE lag_reporte_dias IS NULL) AS lag_nulo FROM typed
