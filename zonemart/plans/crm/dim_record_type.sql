-- Record-type dimension: ids trimmed before taking the newest version.
WITH t AS (
  SELECT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, sobjecttype DESC NULLS LAST, isactive DESC NULLS LAST) = 1
)
SELECT
  id AS "idTipodeRegistro",
  name AS "nomeTipodeRegistro",
  coalesce(description, 'N/A') AS "descricao",
  coalesce(sobjecttype, 'N/A') AS "tipodeObjeto",
  CASE WHEN isactive = 'true' THEN 'Ativo' WHEN isactive = 'false' THEN 'Inativo' ELSE 'N/A' END AS "ativoInativo",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM t
