-- Task dimension: newest version per id, display dates, owner and creator names.
WITH k AS (
  SELECT * FROM crm_task
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status DESC NULLS LAST, status__c DESC NULLS LAST, priority DESC NULLS LAST, type DESC NULLS LAST, tasksubtype DESC NULLS LAST, fase_atual__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, submercado__c DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, reminderdatetime DESC NULLS LAST, completeddatetime DESC NULLS LAST, ishighpriority DESC NULLS LAST, isreminderset DESC NULLS LAST, isclosed DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1
),
u AS (
  SELECT * FROM crm_user
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, usertype DESC NULLS LAST, lastlogindate DESC NULLS LAST, createddate DESC NULLS LAST, contactid DESC NULLS LAST, aboutme DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, department DESC NULLS LAST, division DESC NULLS LAST, gerencia__c DESC NULLS LAST, matricula__c DESC NULLS LAST, isactive DESC NULLS LAST, regional__c DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, managerid DESC NULLS LAST, profileid DESC NULLS LAST) = 1
)
SELECT
  coalesce(k.id, 'N/A') AS "idTarefa",
  strftime(try_strptime(substr(k.createddate, 1, 10) || ' ' || CASE WHEN length(k.createddate) <= 10 THEN '00:00:00' ELSE substr(k.createddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataCriacao",
  strftime(try_strptime(substr(k.activitydate, 1, 10) || ' ' || CASE WHEN length(k.activitydate) <= 10 THEN '00:00:00' ELSE substr(k.activitydate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y') AS "dataTarefa",
  coalesce(k.subject, 'N/A') AS "assunto",
  coalesce(k.description, 'N/A') AS "descricao",
  coalesce(k.accountid, 'N/A') AS "idconta",
  coalesce(k.fase_atual__c, 'N/A') AS "faseAtual",
  coalesce(k.status, 'N/A') AS "statusTarefa",
  coalesce(k.status__c, 'N/A') AS "statusAgendamento",
  coalesce(k.motivo_nao_realizado__c, 'N/A') AS "motivoNaoRealizado",
  coalesce(k.priority, 'N/A') AS "prioridade",
  coalesce(k.observasao_de_conclusao__c, 'N/A') AS "observacao",
  coalesce(k.type, 'N/A') AS "tipo",
  coalesce(k.tasksubtype, 'N/A') AS "subtipo",
  coalesce(k.submercado__c, 'N/A') AS "submercado",
  CASE WHEN k.ishighpriority = 'true' THEN 'SIM' WHEN k.ishighpriority = 'false' THEN 'NAO' ELSE 'N/A' END AS "altaPrioridade",
  CASE WHEN k.isreminderset = 'true' THEN 'SIM' WHEN k.isreminderset = 'false' THEN 'NAO' ELSE 'N/A' END AS "lembrete",
  strftime(try_strptime(substr(k.reminderdatetime, 1, 10) || ' ' || CASE WHEN length(k.reminderdatetime) <= 10 THEN '00:00:00' ELSE substr(k.reminderdatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "datahoraLembrete",
  CASE WHEN k.isclosed = 'true' THEN 'SIM' WHEN k.isclosed = 'false' THEN 'NAO' ELSE 'N/A' END AS "tarefaFechada",
  strftime(try_strptime(substr(k.completeddatetime, 1, 10) || ' ' || CASE WHEN length(k.completeddatetime) <= 10 THEN '00:00:00' ELSE substr(k.completeddatetime, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "datahoraCompletado",
  CASE WHEN k.isdeleted = 'true' THEN 'SIM' WHEN k.isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  strftime(try_strptime(substr(k.lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(k.lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(k.lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S'), '%d/%m/%Y %H:%M') AS "dataUltimaModificacao",
  uo.name AS "nomeproprietario",
  uc.name AS "criadopor",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM k
LEFT JOIN u AS uo ON k.ownerid = uo.id
LEFT JOIN u AS uc ON k.createdbyid = uc.id
