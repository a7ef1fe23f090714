-- Deals won and lost, amount won and activities per representative and month.
WITH every AS (
  SELECT left(closedate, 7) AS mes, ownerid, CASE WHEN iswon = 'true' THEN 1 ELSE 0 END AS g,
    CASE WHEN isclosed = 'true' AND iswon IS DISTINCT FROM 'true' THEN 1 ELSE 0 END AS p,
    CASE WHEN iswon = 'true' THEN TRY_CAST(amount AS DOUBLE) END AS v, 0 AS t, 0 AS c
  FROM (SELECT * FROM crm_opportunity QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1)
  WHERE isdeleted IS DISTINCT FROM 'true'
  UNION ALL SELECT left(activitydate, 7), ownerid, 0, 0, NULL, CASE WHEN isclosed = 'true' THEN 1 ELSE 0 END, 0
  FROM (SELECT * FROM crm_task QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status DESC NULLS LAST, status__c DESC NULLS LAST, priority DESC NULLS LAST, type DESC NULLS LAST, tasksubtype DESC NULLS LAST, fase_atual__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, submercado__c DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, reminderdatetime DESC NULLS LAST, completeddatetime DESC NULLS LAST, ishighpriority DESC NULLS LAST, isreminderset DESC NULLS LAST, isclosed DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1)
  WHERE isdeleted IS DISTINCT FROM 'true'
  UNION ALL SELECT left(activitydate, 7), ownerid, 0, 0, NULL, 0, 1
  FROM (SELECT * FROM crm_appointment QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, createdbyid DESC NULLS LAST, whoid DESC NULLS LAST, whatid DESC NULLS LAST, whocount DESC NULLS LAST, whatcount DESC NULLS LAST, subject DESC NULLS LAST, description DESC NULLS LAST, status__c DESC NULLS LAST, observasao_de_conclusao__c DESC NULLS LAST, eventsubtype DESC NULLS LAST, groupeventtype DESC NULLS LAST, type DESC NULLS LAST, fase_atual__c DESC NULLS LAST, location DESC NULLS LAST, submercado__c DESC NULLS LAST, motivo_nao_realizado__c DESC NULLS LAST, showas DESC NULLS LAST, createddate DESC NULLS LAST, activitydate DESC NULLS LAST, activitydatetime DESC NULLS LAST, startdatetime DESC NULLS LAST, enddate DESC NULLS LAST, enddatetime DESC NULLS LAST, durationinminutes DESC NULLS LAST, ischild DESC NULLS LAST, isdeleted DESC NULLS LAST) = 1)
  WHERE isdeleted IS DISTINCT FROM 'true'
), sums AS (
  SELECT mes, ownerid, sum(g) AS ganhas, sum(p) AS perdidas, sum(v) AS valor_ganho, sum(t) AS tarefas, sum(c) AS compromissos
  FROM every WHERE mes IS NOT NULL GROUP BY ALL
)
SELECT mes, ownerid, u.name AS vendedor, ganhas, perdidas, valor_ganho, tarefas, compromissos
FROM sums LEFT JOIN (SELECT * FROM crm_user QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, usertype DESC NULLS LAST, lastlogindate DESC NULLS LAST, createddate DESC NULLS LAST, contactid DESC NULLS LAST, aboutme DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, department DESC NULLS LAST, division DESC NULLS LAST, gerencia__c DESC NULLS LAST, matricula__c DESC NULLS LAST, isactive DESC NULLS LAST, regional__c DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, managerid DESC NULLS LAST, profileid DESC NULLS LAST) = 1) u ON u.id = ownerid
WHERE ganhas + perdidas + tarefas + compromissos > 0
