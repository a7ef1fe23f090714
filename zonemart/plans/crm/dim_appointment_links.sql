-- Appointment links: newest version per id with raw dates and linked ids.
WITH e AS (
  SELECT * FROM crm_appointment
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, whoid DESC NULLS LAST, whatid DESC NULLS LAST, whocount DESC NULLS LAST, whatcount DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, eventsubtype DESC NULLS LAST, groupeventtype DESC NULLS LAST, type DESC NULLS LAST, fase_atual__c DESC NULLS LAST, location DESC NULLS LAST, submercado__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, showas DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, activitydatetime DESC NULLS LAST, startdatetime DESC NULLS LAST, enddate DESC NULLS LAST, enddatetime DESC NULLS LAST, durationinminutes DESC NULLS LAST, ischild DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
)
SELECT
  id AS "idCompromisso",
  coalesce(subject, 'N/A') AS "assunto",
  coalesce(description, 'N/A') AS "descricao",
  coalesce(status__c, 'N/A') AS "statuscompromisso",
  coalesce(observasao_de_conclusao__c, 'N/A') AS "obervacaoConclusao",
  coalesce(eventsubtype, 'N/A') AS "subTipoDeEvento",
  coalesce(groupeventtype, 'N/A') AS "tipoGrupoDeEvento",
  coalesce(type, 'N/A') AS "tipo",
  coalesce(submercado__c, 'N/A') AS "submercado",
  createddate AS "dataCriacaoCompromisso",
  activitydate AS "dataCompromisso",
  activitydatetime AS "dataHoraCompromisso",
  startdatetime AS "dataHoraInicioCompromisso",
  enddate AS "dataFimCompromisso",
  enddatetime AS "dataHoraFimCompromisso",
  CASE WHEN regexp_full_match(durationinminutes, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(durationinminutes, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(durationinminutes, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "duracaoEmMinutos",
  coalesce(whoid, 'N/A') AS "contato",
  coalesce(whatid, 'N/A') AS "oportunidade",
  coalesce(motivo_nao_realizado__c, 'N/A') AS "motivoNaoRealizado",
  coalesce(showas, 'N/A') AS "mostrarComo",
  coalesce(whatcount, 'N/A') AS "qtdOportunidades",
  coalesce(whocount, 'N/A') AS "qtdContatos",
  CASE WHEN ischild = 'true' THEN 'SIM' WHEN ischild = 'false' THEN 'NAO' ELSE 'N/A' END AS "visaoParticipante",
  CASE WHEN isdeleted = 'true' THEN 'SIM' WHEN isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM e
