-- Appointment dimension: newest version per id, display dates, duration, owner and creator.
WITH e AS (
  SELECT * FROM crm_appointment
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, whoid DESC NULLS LAST, whatid DESC NULLS LAST, whocount DESC NULLS LAST, whatcount DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, eventsubtype DESC NULLS LAST, groupeventtype DESC NULLS LAST, type DESC NULLS LAST, fase_atual__c DESC NULLS LAST, location DESC NULLS LAST, submercado__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, showas DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, activitydatetime DESC NULLS LAST, startdatetime DESC NULLS LAST, enddate DESC NULLS LAST, enddatetime DESC NULLS LAST, durationinminutes DESC NULLS LAST, ischild DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
),
u AS (
  SELECT * FROM crm_user
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, usertype DESC NULLS LAST, lastlogindate DESC NULLS LAST, createddate DESC NULLS LAST, contactid DESC NULLS LAST, aboutme DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, department DESC NULLS LAST, division DESC NULLS LAST, gerencia__c DESC NULLS LAST, matricula__c DESC NULLS LAST, isactive DESC NULLS LAST, regional__c DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, managerid DESC NULLS LAST, profileid DESC NULLS LAST) = 1
)
SELECT
  e.id AS "idCompromisso",
  e.accountid AS "idConta",
  coalesce(e.subject, 'N/A') AS "assunto",
  coalesce(e.description, 'N/A') AS "descricao",
  coalesce(e.status__c, 'N/A') AS "statuscompromisso",
  coalesce(e.observasao_de_conclusao__c, 'N/A') AS "observacaoConclusao",
  coalesce(e.eventsubtype, 'N/A') AS "subTipoDeEvento",
  coalesce(e.groupeventtype, 'N/A') AS "tipoGrupoDeEvento",
  coalesce(e.type, 'N/A') AS "tipo",
  coalesce(e.fase_atual__c, 'N/A') AS "faseatual",
  coalesce(e.location, 'N/A') AS "local",
  coalesce(e.submercado__c, 'N/A') AS "submercado",
  coalesce(e.motivo_nao_realizado__c, 'N/A') AS "motivoNaoRealizado",
  coalesce(e.showas, 'N/A') AS "mostrarComo",
  strftime(try_strptime(substr(e.createddate, 1, 10) || ' ' || CASE WHEN length(e.createddate) <= 10 THEN '00:00:00' ELSE substr(e.createddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataCriacaoCompromisso",
  CASE WHEN regexp_full_match(e.activitydate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(try_strptime(e.activitydate, '%Y-%m-%d'), '%d/%m/%Y') END AS "dataCompromisso",
  strftime(try_strptime(substr(e.activitydatetime, 1, 10) || ' ' || CASE WHEN length(e.activitydatetime) <= 10 THEN '00:00:00' ELSE substr(e.activitydatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataHoraCompromisso",
  strftime(try_strptime(substr(e.startdatetime, 1, 10) || ' ' || CASE WHEN length(e.startdatetime) <= 10 THEN '00:00:00' ELSE substr(e.startdatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataHoraInicioCompromisso",
  CASE WHEN regexp_full_match(e.enddate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN strftime(try_strptime(e.enddate, '%Y-%m-%d'), '%d/%m/%Y') END AS "dataFimCompromisso",
  strftime(try_strptime(substr(e.enddatetime, 1, 10) || ' ' || CASE WHEN length(e.enddatetime) <= 10 THEN '00:00:00' ELSE substr(e.enddatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataHoraFimCompromisso",
  strftime(try_strptime(substr(e.lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(e.lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(e.lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataUltimaModificacao",
  CASE WHEN regexp_full_match(coalesce(e.durationinminutes, '0'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(coalesce(e.durationinminutes, '0'), '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(coalesce(e.durationinminutes, '0'), '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "duracaoEmMinutos",
  CASE WHEN e.ischild = 'true' THEN 'SIM' WHEN e.ischild = 'false' THEN 'NAO' ELSE 'N/A' END AS "visaoParticipante",
  CASE WHEN e.isdeleted = 'true' THEN 'SIM' WHEN e.isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  uo.name AS "nomeproprietario",
  uc.name AS "criadopor",
  '01/01/2025 00:00' AS "datahoraProcessamento"
FROM e
LEFT JOIN u AS uo ON e.ownerid = uo.id
LEFT JOIN u AS uc ON e.createdbyid = uc.id
