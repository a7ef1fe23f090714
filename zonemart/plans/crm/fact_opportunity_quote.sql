-- Opportunity x quote fact over every column of both logs, typed and defaulted after the join.
WITH o AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
),
q AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
)
SELECT
  coalesce(q.id, 'semCotacao') || '_' || coalesce(o.id, 'semOportunidade') AS chave,
  coalesce(o.id, 'N/A') AS "id_oportunidade",
  coalesce(o.name, 'N/A') AS "name_oportunidade",
  coalesce(o.accountid, 'N/A') AS "accountid_oportunidade",
  coalesce(o.recordtypeid, 'N/A') AS "recordtypeid_oportunidade",
  coalesce(o.ownerid, 'N/A') AS "ownerid_oportunidade",
  coalesce(o.stagename, 'N/A') AS "stagename_oportunidade",
  CASE WHEN o.isclosed = 'true' THEN 'SIM' WHEN o.isclosed = 'false' THEN 'NÃO' ELSE 'N/A' END AS "isclosed_oportunidade",
  CASE WHEN o.iswon = 'true' THEN 'SIM' WHEN o.iswon = 'false' THEN 'NÃO' ELSE 'N/A' END AS "iswon_oportunidade",
  CASE WHEN o.isdeleted = 'true' THEN 'SIM' WHEN o.isdeleted = 'false' THEN 'NÃO' ELSE 'N/A' END AS "isdeleted_oportunidade",
  CASE WHEN regexp_full_match(o.amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(o.amount) AS FLOAT) END AS "amount_oportunidade",
  CASE WHEN regexp_full_match(o.probability, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(o.probability) AS FLOAT) END AS "probability_oportunidade",
  coalesce(o.closedate, 'N/A') AS "closedate_oportunidade",
  coalesce(o.createddate, 'N/A') AS "createddate_oportunidade",
  coalesce(o.lastmodifieddate, 'N/A') AS "lastmodifieddate_oportunidade",
  coalesce(o.type, 'N/A') AS "type_oportunidade",
  coalesce(o.leadsource, 'N/A') AS "leadsource_oportunidade",
  coalesce(o.regional__c, 'N/A') AS "regional__c_oportunidade",
  coalesce(o.submercado__c, 'N/A') AS "submercado__c_oportunidade",
  coalesce(o.distribuidora__c, 'N/A') AS "distribuidora__c_oportunidade",
  coalesce(o.tipo_cliente__c, 'N/A') AS "tipo_cliente__c_oportunidade",
  CASE WHEN regexp_full_match(o.volume_mwm__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(o.volume_mwm__c) AS FLOAT) END AS "volume_mwm__c_oportunidade",
  CASE WHEN regexp_full_match(o.consumo_total_kwh__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(o.consumo_total_kwh__c) AS FLOAT) END AS "consumo_total_kwh__c_oportunidade",
  CASE WHEN regexp_full_match(o.ageindays, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(o.ageindays, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(o.ageindays, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "ageindays_oportunidade",
  CASE WHEN regexp_full_match(o.fiscalyear, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(o.fiscalyear, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(o.fiscalyear, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "fiscalyear_oportunidade",
  CASE WHEN regexp_full_match(o.fiscalquarter, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(o.fiscalquarter, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(o.fiscalquarter, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "fiscalquarter_oportunidade",
  coalesce(o.numeroproposta__c, 'N/A') AS "numeroproposta__c_oportunidade",
  coalesce(o.inicio_de_suprimento__c, 'N/A') AS "inicio_de_suprimento__c_oportunidade",
  coalesce(o.fim_de_suprimento__c, 'N/A') AS "fim_de_suprimento__c_oportunidade",
  coalesce(o.description, 'N/A') AS "description_oportunidade",
  coalesce(q.id, 'N/A') AS "id_cotacao",
  coalesce(q.name, 'N/A') AS "name_cotacao",
  coalesce(q.opportunityid, 'N/A') AS "opportunityid_cotacao",
  coalesce(q.accountid, 'N/A') AS "accountid_cotacao",
  coalesce(q.ownerid, 'N/A') AS "ownerid_cotacao",
  coalesce(q.recordtypeid, 'N/A') AS "recordtypeid_cotacao",
  coalesce(q.status, 'N/A') AS "status_cotacao",
  coalesce(q.createddate, 'N/A') AS "createddate_cotacao",
  coalesce(q.lastmodifieddate, 'N/A') AS "lastmodifieddate_cotacao",
  coalesce(q.expirationdate, 'N/A') AS "expirationdate_cotacao",
  CASE WHEN regexp_full_match(q.grandtotal, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.grandtotal) AS FLOAT) END AS "grandtotal_cotacao",
  CASE WHEN regexp_full_match(q.subtotal, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(q.subtotal, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(q.subtotal, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "subtotal_cotacao",
  CASE WHEN regexp_full_match(q.totalprice, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.totalprice) AS FLOAT) END AS "totalprice_cotacao",
  CASE WHEN regexp_full_match(q.quotenumber, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.quotenumber) AS FLOAT) END AS "quotenumber_cotacao",
  CASE WHEN regexp_full_match(q.lineitemcount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(q.lineitemcount, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(q.lineitemcount, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "lineitemcount_cotacao",
  CASE WHEN regexp_full_match(q.discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.discount) AS FLOAT) END AS "discount_cotacao",
  CASE WHEN regexp_full_match(q.preco_medio_venda__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.preco_medio_venda__c) AS FLOAT) END AS "preco_medio_venda__c_cotacao",
  CASE WHEN regexp_full_match(q.volume_mwm_de_energia__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.volume_mwm_de_energia__c) AS FLOAT) END AS "volume_mwm_de_energia__c_cotacao",
  CASE WHEN regexp_full_match(q.de_desconto_ofertado__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.de_desconto_ofertado__c) AS FLOAT) END AS "de_desconto_ofertado__c_cotacao",
  coalesce(q.submercado__c, 'N/A') AS "submercado__c_cotacao",
  coalesce(q.tipo_cotacao__c, 'N/A') AS "tipo_cotacao__c_cotacao",
  coalesce(q.modalidade_de_negocio__c, 'N/A') AS "modalidade_de_negocio__c_cotacao",
  CASE WHEN q.isdeleted = 'true' THEN 'SIM' WHEN q.isdeleted = 'false' THEN 'NÃO' ELSE 'N/A' END AS "isdeleted_cotacao",
  CASE WHEN q.issyncing = 'true' THEN 'SIM' WHEN q.issyncing = 'false' THEN 'NÃO' ELSE 'N/A' END AS "issyncing_cotacao",
  CASE WHEN q.cliente_vip__c = 'true' THEN 'SIM' WHEN q.cliente_vip__c = 'false' THEN 'NÃO' ELSE 'N/A' END AS "cliente_vip__c_cotacao",
  coalesce(q.billingcity, 'N/A') AS "billingcity_cotacao",
  coalesce(q.billingstate, 'N/A') AS "billingstate_cotacao",
  coalesce(q.description, 'N/A') AS "description_cotacao",
  CASE WHEN o.id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' END AS "datahoraPreProcessamento"
FROM q FULL OUTER JOIN o ON q.opportunityid = o.id
