-- Lookup references in the current CRM state that point at no current record.
WITH c_account AS (
  SELECT * FROM crm_account
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, createddate DESC NULLS LAST, isdeleted DESC NULLS LAST, recordtypeid DESC NULLS LAST, parentid DESC NULLS LAST, regionalpesquisa__c DESC NULLS LAST, contato_representante__c DESC NULLS LAST, conta_contrato__c DESC NULLS LAST, natureza_da_unidade_consumidora__c DESC NULLS LAST, accountsource DESC NULLS LAST, status__c DESC NULLS LAST, cnpj__c DESC NULLS LAST, razao_social__c DESC NULLS LAST, nome_fantasia__c DESC NULLS LAST, cpf__c DESC NULLS LAST, billingstreet DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, billingpostalcode DESC NULLS LAST, shippingcity DESC NULLS LAST, shippingstate DESC NULLS LAST, email__c DESC NULLS LAST, phone DESC NULLS LAST, classe_de_tensao__c DESC NULLS LAST, modalidade_tarifaria__c DESC NULLS LAST, submercado__c DESC NULLS LAST, fornecedor_de_energia__c DESC NULLS LAST, numero_de_ucs__c DESC NULLS LAST, numberofemployees DESC NULLS LAST, iar__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, demanda_total_kw__c DESC NULLS LAST, ispartner DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, observacoes_gerais__c DESC NULLS LAST) = 1
),
c_contact AS (
  SELECT * FROM crm_contact
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, name DESC NULLS LAST, salutation DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, title DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, mailingstreet DESC NULLS LAST, mailingcity DESC NULLS LAST, mailingstate DESC NULLS LAST, mailingpostalcode DESC NULLS LAST, mailingcountry DESC NULLS LAST, carteira__c DESC NULLS LAST, regional__c DESC NULLS LAST, department DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
),
c_opportunity AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
),
c_quote AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
),
c_task AS (
  SELECT * FROM crm_task
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status DESC NULLS LAST, status__c DESC NULLS LAST, priority DESC NULLS LAST, type DESC NULLS LAST, tasksubtype DESC NULLS LAST, fase_atual__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, submercado__c DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, reminderdatetime DESC NULLS LAST, completeddatetime DESC NULLS LAST, ishighpriority DESC NULLS LAST, isreminderset DESC NULLS LAST, isclosed DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
),
c_appointment AS (
  SELECT * FROM crm_appointment
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, whoid DESC NULLS LAST, whatid DESC NULLS LAST, whocount DESC NULLS LAST, whatcount DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, eventsubtype DESC NULLS LAST, groupeventtype DESC NULLS LAST, type DESC NULLS LAST, fase_atual__c DESC NULLS LAST, location DESC NULLS LAST, submercado__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, showas DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, activitydatetime DESC NULLS LAST, startdatetime DESC NULLS LAST, enddate DESC NULLS LAST, enddatetime DESC NULLS LAST, durationinminutes DESC NULLS LAST, ischild DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
),
c_user AS (
  SELECT * FROM crm_user
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, usertype DESC NULLS LAST, lastlogindate DESC NULLS LAST, createddate DESC NULLS LAST, contactid DESC NULLS LAST, aboutme DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, department DESC NULLS LAST, division DESC NULLS LAST, gerencia__c DESC NULLS LAST, matricula__c DESC NULLS LAST, isactive DESC NULLS LAST, regional__c DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, managerid DESC NULLS LAST, profileid DESC NULLS LAST) = 1
),
c_region AS (
  SELECT * FROM crm_region
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, distribuidora__c DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
),
c_record_type AS (
  SELECT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, sobjecttype DESC NULLS LAST, isactive DESC NULLS LAST) = 1
)
SELECT 'crm_account.parentid' AS referencia, count(parentid) AS com_valor,
  count(*) FILTER (WHERE parentid IS NOT NULL AND parentid NOT IN (SELECT id FROM c_account)) AS sem_alvo
FROM c_account
UNION ALL
SELECT 'crm_account.regionalpesquisa__c' AS referencia, count(regionalpesquisa__c) AS com_valor,
  count(*) FILTER (WHERE regionalpesquisa__c IS NOT NULL AND regionalpesquisa__c NOT IN (SELECT id FROM c_region)) AS sem_alvo
FROM c_account
UNION ALL
SELECT 'crm_account.contato_representante__c' AS referencia, count(contato_representante__c) AS com_valor,
  count(*) FILTER (WHERE contato_representante__c IS NOT NULL AND contato_representante__c NOT IN (SELECT id FROM c_contact)) AS sem_alvo
FROM c_account
UNION ALL
SELECT 'crm_account.recordtypeid' AS referencia, count(recordtypeid) AS com_valor,
  count(*) FILTER (WHERE recordtypeid IS NOT NULL AND recordtypeid NOT IN (SELECT id FROM c_record_type)) AS sem_alvo
FROM c_account
UNION ALL
SELECT 'crm_contact.accountid' AS referencia, count(accountid) AS com_valor,
  count(*) FILTER (WHERE accountid IS NOT NULL AND accountid NOT IN (SELECT id FROM c_account)) AS sem_alvo
FROM c_contact
UNION ALL
SELECT 'crm_opportunity.accountid' AS referencia, count(accountid) AS com_valor,
  count(*) FILTER (WHERE accountid IS NOT NULL AND accountid NOT IN (SELECT id FROM c_account)) AS sem_alvo
FROM c_opportunity
UNION ALL
SELECT 'crm_opportunity.ownerid' AS referencia, count(ownerid) AS com_valor,
  count(*) FILTER (WHERE ownerid IS NOT NULL AND ownerid NOT IN (SELECT id FROM c_user)) AS sem_alvo
FROM c_opportunity
UNION ALL
SELECT 'crm_quote.opportunityid' AS referencia, count(opportunityid) AS com_valor,
  count(*) FILTER (WHERE opportunityid IS NOT NULL AND opportunityid NOT IN (SELECT id FROM c_opportunity)) AS sem_alvo
FROM c_quote
UNION ALL
SELECT 'crm_task.accountid' AS referencia, count(accountid) AS com_valor,
  count(*) FILTER (WHERE accountid IS NOT NULL AND accountid NOT IN (SELECT id FROM c_account)) AS sem_alvo
FROM c_task
UNION ALL
SELECT 'crm_task.ownerid' AS referencia, count(ownerid) AS com_valor,
  count(*) FILTER (WHERE ownerid IS NOT NULL AND ownerid NOT IN (SELECT id FROM c_user)) AS sem_alvo
FROM c_task
UNION ALL
SELECT 'crm_appointment.accountid' AS referencia, count(accountid) AS com_valor,
  count(*) FILTER (WHERE accountid IS NOT NULL AND accountid NOT IN (SELECT id FROM c_account)) AS sem_alvo
FROM c_appointment
UNION ALL
SELECT 'crm_appointment.ownerid' AS referencia, count(ownerid) AS com_valor,
  count(*) FILTER (WHERE ownerid IS NOT NULL AND ownerid NOT IN (SELECT id FROM c_user)) AS sem_alvo
FROM c_appointment
