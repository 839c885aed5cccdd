-- orphan_report: final query over the warehouse CTEs of warehouse.sql.
SELECT dimensao, chave, orfaos, orfaos = 0 AS ok FROM (VALUES
  ('dim_tempo', 'sk_tempo', (SELECT count(*) FROM fato_avistamento f WHERE f.sk_tempo IS NULL OR f.sk_tempo NOT IN (SELECT sk_tempo FROM dim_tempo WHERE sk_tempo IS NOT NULL))),
  ('dim_local', 'sk_local', (SELECT count(*) FROM fato_avistamento f WHERE f.sk_local IS NULL OR f.sk_local NOT IN (SELECT sk_local FROM dim_local WHERE sk_local IS NOT NULL))),
  ('dim_formato', 'sk_formato', (SELECT count(*) FROM fato_avistamento f WHERE f.sk_formato IS NULL OR f.sk_formato NOT IN (SELECT sk_formato FROM dim_formato WHERE sk_formato IS NOT NULL))),
  ('dim_fonte', 'sk_fonte', (SELECT count(*) FROM fato_avistamento f WHERE f.sk_fonte IS NULL OR f.sk_fonte NOT IN (SELECT sk_fonte FROM dim_fonte WHERE sk_fonte IS NOT NULL))),
  ('dim_aeroporto', 'sk_aeroporto', (SELECT count(*) FROM fato_avistamento f WHERE f.sk_aeroporto IS NOT NULL AND f.sk_aeroporto NOT IN (SELECT sk_aeroporto FROM dim_aeroporto WHERE sk_aeroporto IS NOT NULL)))
) v(dimensao, chave, orfaos)
