-- Stays of every opportunity in each sales stage.
WITH versions AS (
  SELECT id, lastmodifieddate, stagename
  FROM crm_opportunity
  WHERE lastmodifieddate IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, lastmodifieddate ORDER BY source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
), moved AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY id ORDER BY lastmodifieddate)
  QUALIFY row_number() OVER w = 1 OR lag(stagename) OVER w IS DISTINCT FROM stagename
), stays AS (
  SELECT id, row_number() OVER w AS ordem, stagename AS etapa, lastmodifieddate AS entrada,
    lead(lastmodifieddate) OVER w AS saida
  FROM moved
  WINDOW w AS (PARTITION BY id ORDER BY lastmodifieddate)
)
SELECT *, date_diff('day', CAST(try_strptime(left(entrada, 10), '%Y-%m-%d') AS DATE),
  CAST(try_strptime(left(saida, 10), '%Y-%m-%d') AS DATE)) AS dias
FROM stays
