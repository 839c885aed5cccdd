-- table_counts: final query over the warehouse CTEs of warehouse.sql.
SELECT tabela, linhas, linhas = 0 AS vazia FROM (VALUES
  ('dim_tempo', (SELECT count(*) FROM dim_tempo)), ('dim_local', (SELECT count(*) FROM dim_local)),
  ('dim_formato', (SELECT count(*) FROM dim_formato)), ('dim_fonte', (SELECT count(*) FROM dim_fonte)),
  ('dim_clima', (SELECT count(*) FROM dim_clima)), ('dim_aeroporto', (SELECT count(*) FROM dim_aeroporto)),
  ('dim_evento_espacial', (SELECT count(*) FROM dim_evento_espacial)),
  ('dim_interesse_cultural', (SELECT count(*) FROM dim_interesse_cultural)),
  ('fato_avistamento', (SELECT count(*) FROM fato_avistamento))) v(tabela, linhas)
