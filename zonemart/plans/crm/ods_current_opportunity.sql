-- Current state of every opportunity, all source columns, stamped.
WITH o AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
)
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS "datahoraPreProcessamento" FROM o
