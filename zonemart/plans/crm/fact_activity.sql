-- Activity fact: tasks and appointments of known non-distributor accounts.
WITH a AS (
  SELECT * FROM crm_account
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, createddate DESC NULLS LAST, isdeleted DESC NULLS LAST, recordtypeid DESC NULLS LAST, parentid DESC NULLS LAST, regionalpesquisa__c DESC NULLS LAST, contato_representante__c DESC NULLS LAST, conta_contrato__c DESC NULLS LAST, natureza_da_unidade_consumidora__c DESC NULLS LAST, accountsource DESC NULLS LAST, status__c DESC NULLS LAST, cnpj__c DESC NULLS LAST, razao_social__c DESC NULLS LAST, nome_fantasia__c DESC NULLS LAST, cpf__c DESC NULLS LAST, billingstreet DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, billingpostalcode DESC NULLS LAST, shippingcity DESC NULLS LAST, shippingstate DESC NULLS LAST, email__c DESC NULLS LAST, phone DESC NULLS LAST, classe_de_tensao__c DESC NULLS LAST, modalidade_tarifaria__c DESC NULLS LAST, submercado__c DESC NULLS LAST, fornecedor_de_energia__c DESC NULLS LAST, numero_de_ucs__c DESC NULLS LAST, numberofemployees DESC NULLS LAST, iar__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, demanda_total_kw__c DESC NULLS LAST, ispartner DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, observacoes_gerais__c DESC NULLS LAST) = 1
),
c AS (
  SELECT * FROM crm_contact
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, name DESC NULLS LAST, salutation DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, title DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, mailingstreet DESC NULLS LAST, mailingcity DESC NULLS LAST, mailingstate DESC NULLS LAST, mailingpostalcode DESC NULLS LAST, mailingcountry DESC NULLS LAST, carteira__c DESC NULLS LAST, regional__c DESC NULLS LAST, department DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
),
t AS (
  SELECT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, sobjecttype DESC NULLS LAST, isactive DESC NULLS LAST) = 1
),
type_ids AS (SELECT DISTINCT id AS type_id FROM t WHERE name = 'Distribuidora' AND sobjecttype = 'Account'),
k AS (
  SELECT * FROM crm_task
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status DESC NULLS LAST, status__c DESC NULLS LAST, priority DESC NULLS LAST, type DESC NULLS LAST, tasksubtype DESC NULLS LAST, fase_atual__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, submercado__c DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, reminderdatetime DESC NULLS LAST, completeddatetime DESC NULLS LAST, ishighpriority DESC NULLS LAST, isreminderset DESC NULLS LAST, isclosed DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
),
e AS (
  SELECT * FROM crm_appointment
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, whoid DESC NULLS LAST, whatid DESC NULLS LAST, whocount DESC NULLS LAST, whatcount DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, eventsubtype DESC NULLS LAST, groupeventtype DESC NULLS LAST, type DESC NULLS LAST, fase_atual__c DESC NULLS LAST, location DESC NULLS LAST, submercado__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, showas DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, activitydatetime DESC NULLS LAST, startdatetime DESC NULLS LAST, enddate DESC NULLS LAST, enddatetime DESC NULLS LAST, durationinminutes DESC NULLS LAST, ischild DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
),
u AS (
  SELECT * FROM crm_user
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, usertype DESC NULLS LAST, lastlogindate DESC NULLS LAST, createddate DESC NULLS LAST, contactid DESC NULLS LAST, aboutme DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, department DESC NULLS LAST, division DESC NULLS LAST, gerencia__c DESC NULLS LAST, matricula__c DESC NULLS LAST, isactive DESC NULLS LAST, regional__c DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, managerid DESC NULLS LAST, profileid DESC NULLS LAST) = 1
),
acc AS (
  SELECT a.id AS idconta, a.name AS nomeconta, coalesce(a.accountsource, 'N/A') AS origemconta, coalesce(a.conta_contrato__c, 'N/A') AS "contaContrato", coalesce(a.status__c, 'N/A') AS "statusConta", coalesce(a.cnpj__c, 'N/A') AS cnpj, coalesce(a.cpf__c, 'N/A') AS cpf, coalesce(a.razao_social__c, 'N/A') AS razaosocial, c.name AS nomerepresentante
  FROM a LEFT JOIN c ON a.contato_representante__c = c.id
  WHERE a.recordtypeid IS NOT NULL AND a.recordtypeid NOT IN (SELECT type_id FROM type_ids)
),
act AS (
  SELECT coalesce(k.accountid, 'N/A') AS acc_id, coalesce(k.id, 'N/A') AS idatividade, 'Tarefa' AS origem, uo.name AS proprietario,
    strftime(try_strptime(substr(k.activitydate, 1, 10) || ' ' || CASE WHEN length(k.activitydate) <= 10 THEN '00:00:00' ELSE substr(k.activitydate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y') AS "dataAtividade", strftime(try_strptime(substr(k.createddate, 1, 10) || ' ' || CASE WHEN length(k.createddate) <= 10 THEN '00:00:00' ELSE substr(k.createddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataCriacao", uc.name AS criadopor,
    coalesce(k.subject, 'N/A') AS assunto, coalesce(k.description, 'N/A') AS descricao, 'N/A' AS local, coalesce(k.type, 'N/A') AS tipo,
    coalesce(k.tasksubtype, 'N/A') AS subtipo, coalesce(k.status__c, 'N/A') AS status, coalesce(k.status, 'N/A') AS "statusGeral",
    coalesce(k.fase_atual__c, 'N/A') AS faseatual, strftime(try_strptime(substr(k.completeddatetime, 1, 10) || ' ' || CASE WHEN length(k.completeddatetime) <= 10 THEN '00:00:00' ELSE substr(k.completeddatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataEncerramento", coalesce(k.priority, 'N/A') AS prioridade,
    coalesce(k.submercado__c, 'N/A') AS submercado, 'N/A' AS "mostrarComo", coalesce(k.motivo_nao_realizado__c, 'N/A') AS "motivoNaoRealizado",
    coalesce(k.observasao_de_conclusao__c, 'N/A') AS observacao, strftime(try_strptime(substr(k.lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(k.lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(k.lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataUltimaModificacao"
  FROM k LEFT JOIN u AS uo ON k.ownerid = uo.id LEFT JOIN u AS uc ON k.createdbyid = uc.id
  UNION ALL
  SELECT e.accountid, e.id, 'Compromisso', uo.name, CASE WHEN regexp_full_match(e.activitydate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(try_strptime(e.activitydate, '%Y-%m-%d'), '%d/%m/%Y') END, strftime(try_strptime(substr(e.createddate, 1, 10) || ' ' || CASE WHEN length(e.createddate) <= 10 THEN '00:00:00' ELSE substr(e.createddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M'), uc.name,
    coalesce(e.subject, 'N/A'), coalesce(e.description, 'N/A'), coalesce(e.location, 'N/A'), coalesce(e.type, 'N/A'), coalesce(e.eventsubtype, 'N/A'), coalesce(e.status__c, 'N/A'), 'N/A',
    coalesce(e.fase_atual__c, 'N/A'), strftime(try_strptime(substr(e.enddatetime, 1, 10) || ' ' || CASE WHEN length(e.enddatetime) <= 10 THEN '00:00:00' ELSE substr(e.enddatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M'), 'N/A', coalesce(e.submercado__c, 'N/A'), coalesce(e.showas, 'N/A'),
    coalesce(e.motivo_nao_realizado__c, 'N/A'), coalesce(e.observasao_de_conclusao__c, 'N/A'), strftime(try_strptime(substr(e.lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(e.lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(e.lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M')
  FROM e LEFT JOIN u AS uo ON e.ownerid = uo.id LEFT JOIN u AS uc ON e.createdbyid = uc.id
)
SELECT acc.*, act.* EXCLUDE (acc_id), TIMESTAMP '2025-01-01 00:00:00' AS "datahoraPreProcessamento"
FROM act JOIN acc ON act.acc_id = acc.idconta
