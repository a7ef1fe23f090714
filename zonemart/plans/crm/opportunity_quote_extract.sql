-- Untyped extract: defaults applied to each side before the full join.
WITH o0 AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
),
q0 AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
),
o AS (SELECT coalesce(id, 'N/A') AS id, coalesce(name, 'N/A') AS name, coalesce(accountid, 'N/A') AS accountid, coalesce(recordtypeid, 'N/A') AS recordtypeid, coalesce(ownerid, 'N/A') AS ownerid, coalesce(stagename, 'N/A') AS stagename, coalesce(isclosed, 'N/A') AS isclosed, coalesce(iswon, 'N/A') AS iswon, coalesce(isdeleted, 'N/A') AS isdeleted, coalesce(amount, 'N/A') AS amount, coalesce(probability, 'N/A') AS probability, coalesce(closedate, 'N/A') AS closedate, coalesce(createddate, 'N/A') AS createddate, coalesce(lastmodifieddate, 'N/A') AS lastmodifieddate, coalesce(type, 'N/A') AS type, coalesce(leadsource, 'N/A') AS leadsource, coalesce(regional__c, 'N/A') AS regional__c, coalesce(submercado__c, 'N/A') AS submercado__c, coalesce(distribuidora__c, 'N/A') AS distribuidora__c, coalesce(tipo_cliente__c, 'N/A') AS tipo_cliente__c, coalesce(volume_mwm__c, 'N/A') AS volume_mwm__c, coalesce(consumo_total_kwh__c, 'N/A') AS consumo_total_kwh__c, coalesce(ageindays, 'N/A') AS ageindays, coalesce(fiscalyear, 'N/A') AS fiscalyear, coalesce(fiscalquarter, 'N/A') AS fiscalquarter, coalesce(numeroproposta__c, 'N/A') AS numeroproposta__c, coalesce(inicio_de_suprimento__c, 'N/A') AS inicio_de_suprimento__c, coalesce(fim_de_suprimento__c, 'N/A') AS fim_de_suprimento__c, coalesce(description, 'N/A') AS description, coalesce(source_file, 'N/A') AS source_file FROM o0),
q AS (SELECT coalesce(id, 'N/A') AS id, coalesce(name, 'N/A') AS name, coalesce(opportunityid, 'N/A') AS opportunityid, coalesce(accountid, 'N/A') AS accountid, coalesce(ownerid, 'N/A') AS ownerid, coalesce(recordtypeid, 'N/A') AS recordtypeid, coalesce(status, 'N/A') AS status, coalesce(createddate, 'N/A') AS createddate, coalesce(lastmodifieddate, 'N/A') AS lastmodifieddate, coalesce(expirationdate, 'N/A') AS expirationdate, coalesce(grandtotal, 'N/A') AS grandtotal, coalesce(subtotal, 'N/A') AS subtotal, coalesce(totalprice, 'N/A') AS totalprice, coalesce(quotenumber, 'N/A') AS quotenumber, coalesce(lineitemcount, 'N/A') AS lineitemcount, coalesce(discount, 'N/A') AS discount, coalesce(preco_medio_venda__c, 'N/A') AS preco_medio_venda__c, coalesce(volume_mwm_de_energia__c, 'N/A') AS volume_mwm_de_energia__c, coalesce(de_desconto_ofertado__c, 'N/A') AS de_desconto_ofertado__c, coalesce(submercado__c, 'N/A') AS submercado__c, coalesce(tipo_cotacao__c, 'N/A') AS tipo_cotacao__c, coalesce(modalidade_de_negocio__c, 'N/A') AS modalidade_de_negocio__c, coalesce(isdeleted, 'N/A') AS isdeleted, coalesce(issyncing, 'N/A') AS issyncing, coalesce(cliente_vip__c, 'N/A') AS cliente_vip__c, coalesce(billingcity, 'N/A') AS billingcity, coalesce(billingstate, 'N/A') AS billingstate, coalesce(description, 'N/A') AS description, coalesce(source_file, 'N/A') AS source_file FROM q0)
SELECT
  coalesce(q.id, 'semCotacao') || '_' || coalesce(o.id, 'semOportunidade') AS chave,
  o.id AS "id_oportunidade",
  o.name AS "name_oportunidade",
  o.accountid AS "accountid_oportunidade",
  o.recordtypeid AS "recordtypeid_oportunidade",
  o.ownerid AS "ownerid_oportunidade",
  o.stagename AS "stagename_oportunidade",
  o.isclosed AS "isclosed_oportunidade",
  o.iswon AS "iswon_oportunidade",
  o.isdeleted AS "isdeleted_oportunidade",
  o.amount AS "amount_oportunidade",
  o.probability AS "probability_oportunidade",
  o.closedate AS "closedate_oportunidade",
  o.createddate AS "createddate_oportunidade",
  o.lastmodifieddate AS "lastmodifieddate_oportunidade",
  o.type AS "type_oportunidade",
  o.leadsource AS "leadsource_oportunidade",
  o.regional__c AS "regional__c_oportunidade",
  o.submercado__c AS "submercado__c_oportunidade",
  o.distribuidora__c AS "distribuidora__c_oportunidade",
  o.tipo_cliente__c AS "tipo_cliente__c_oportunidade",
  o.volume_mwm__c AS "volume_mwm__c_oportunidade",
  o.consumo_total_kwh__c AS "consumo_total_kwh__c_oportunidade",
  o.ageindays AS "ageindays_oportunidade",
  o.fiscalyear AS "fiscalyear_oportunidade",
  o.fiscalquarter AS "fiscalquarter_oportunidade",
  o.numeroproposta__c AS "numeroproposta__c_oportunidade",
  o.inicio_de_suprimento__c AS "inicio_de_suprimento__c_oportunidade",
  o.fim_de_suprimento__c AS "fim_de_suprimento__c_oportunidade",
  o.description AS "description_oportunidade",
  o.source_file AS "source_file_oportunidade",
  q.id AS "id_cotacao",
  q.name AS "name_cotacao",
  q.opportunityid AS "opportunityid_cotacao",
  q.accountid AS "accountid_cotacao",
  q.ownerid AS "ownerid_cotacao",
  q.recordtypeid AS "recordtypeid_cotacao",
  q.status AS "status_cotacao",
  q.createddate AS "createddate_cotacao",
  q.lastmodifieddate AS "lastmodifieddate_cotacao",
  q.expirationdate AS "expirationdate_cotacao",
  q.grandtotal AS "grandtotal_cotacao",
  q.subtotal AS "subtotal_cotacao",
  q.totalprice AS "totalprice_cotacao",
  q.quotenumber AS "quotenumber_cotacao",
  q.lineitemcount AS "lineitemcount_cotacao",
  q.discount AS "discount_cotacao",
  q.preco_medio_venda__c AS "preco_medio_venda__c_cotacao",
  q.volume_mwm_de_energia__c AS "volume_mwm_de_energia__c_cotacao",
  q.de_desconto_ofertado__c AS "de_desconto_ofertado__c_cotacao",
  q.submercado__c AS "submercado__c_cotacao",
  q.tipo_cotacao__c AS "tipo_cotacao__c_cotacao",
  q.modalidade_de_negocio__c AS "modalidade_de_negocio__c_cotacao",
  q.isdeleted AS "isdeleted_cotacao",
  q.issyncing AS "issyncing_cotacao",
  q.cliente_vip__c AS "cliente_vip__c_cotacao",
  q.billingcity AS "billingcity_cotacao",
  q.billingstate AS "billingstate_cotacao",
  q.description AS "description_cotacao",
  q.source_file AS "source_file_cotacao"
FROM q FULL OUTER JOIN o ON q.opportunityid = o.id
