-- stage_sighting_reports: final query over the warehouse CTEs of warehouse.sql.
SELECT line_no, data_completa, cidade, estado, pais, shape, duracao_segundos, duracao_suspeita, lag_reporte_dias, latitude, longitude, fonte FROM staging
