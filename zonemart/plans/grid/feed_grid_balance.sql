-- Every landed balance drop, trusted names, measures as doubles, stamped.
SELECT
  try_strptime(data_boletim, '%Y-%m-%d')::DATE AS "Data",
  submercado AS "Submercado",
  CASE WHEN regexp_full_match(hidreletrica, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(hidreletrica) AS DOUBLE) END AS "Hidreletrica",
  CASE WHEN regexp_full_match(termeletrica_convencional, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(termeletrica_convencional) AS DOUBLE) END AS "Termeletrica_Convencional",
  CASE WHEN regexp_full_match(termeletrica_nuclear, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(termeletrica_nuclear) AS DOUBLE) END AS "Termeletrica_Nuclear",
  CASE WHEN regexp_full_match(eolica, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(eolica) AS DOUBLE) END AS "Eolica",
  CASE WHEN regexp_full_match(solar, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(solar) AS DOUBLE) END AS "Solar",
  CASE WHEN regexp_full_match(total_carga, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(total_carga) AS DOUBLE) END AS "Total_Carga",
  CASE WHEN regexp_full_match(total_geracao, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(total_geracao) AS DOUBLE) END AS "Total_Geracao",
  CASE WHEN regexp_full_match(itaipu, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(itaipu) AS DOUBLE) END AS "Itaipu",
  CASE WHEN regexp_full_match(intercambio_nacional, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(intercambio_nacional) AS DOUBLE) END AS "Intercambio_Nacional",
  CASE WHEN regexp_full_match(intercambio_internacional, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(intercambio_internacional) AS DOUBLE) END AS "Intercambio_Internacional",
  CASE WHEN regexp_full_match(exportacao, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(exportacao) AS DOUBLE) END AS "Exportacao",
  CASE WHEN regexp_full_match(importacao, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(importacao) AS DOUBLE) END AS "Importacao",
  CASE WHEN regexp_full_match(ena_armazenada_perc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(ena_armazenada_perc) AS DOUBLE) END AS "ENA_Armazenada_Perc",
  CASE WHEN regexp_full_match(ena_bruta_perc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(ena_bruta_perc) AS DOUBLE) END AS "ENA_Bruta_Perc",
  CASE WHEN regexp_full_match(ena_mwmed, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(ena_mwmed) AS DOUBLE) END AS "ENA_Mwmed",
  CASE WHEN regexp_full_match(ear, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(ear) AS DOUBLE) END AS "EAR",
  CASE WHEN regexp_full_match(ear_perc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(ear_perc) AS DOUBLE) END AS "EAR_Perc",
  CASE WHEN regexp_full_match(ear_desvio, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(ear_desvio) AS DOUBLE) END AS "EAR_Desvio",
  CASE WHEN regexp_full_match(variacao_perc, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(variacao_perc) AS DOUBLE) END AS "Variacao_Perc",
  CASE WHEN regexp_full_match(variacao, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(variacao) AS DOUBLE) END AS "Variacao",
  TIMESTAMP '2025-01-01 00:00:00' AS data_hora_processamento
FROM grid_balance
