-- Region dimension: newest version per id, defaults and labelled flag.
WITH r AS (
  SELECT * FROM crm_region
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, distribuidora__c DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
)
SELECT
  id AS "idRegional",
  name AS "nomeRegional",
  coalesce(distribuidora__c, 'N/A') AS "distribuidora",
  coalesce(lastactivitydate, 'N/A') AS "ultimaAtividade",
  CASE WHEN isdeleted = 'true' THEN 'SIM' WHEN isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM r
