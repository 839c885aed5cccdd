-- key_coverage: final query over the warehouse CTEs of warehouse.sql.
SELECT count(*) AS total, count(sk_clima) AS com_clima, count(sk_evento_espacial) AS com_evento_espacial,
  count(sk_interesse_cultural) AS com_interesse FROM fato_avistamento
