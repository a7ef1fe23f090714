-- User dimension: newest version per id, mobile number preferred.
WITH u AS (
  SELECT * FROM crm_user
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, usertype DESC NULLS LAST, lastlogindate DESC NULLS LAST, createddate DESC NULLS LAST, contactid DESC NULLS LAST, aboutme DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, department DESC NULLS LAST, division DESC NULLS LAST, gerencia__c DESC NULLS LAST, matricula__c DESC NULLS LAST, isactive DESC NULLS LAST, regional__c DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, title DESC NULLS LAST, managerid DESC NULLS LAST, profileid DESC NULLS LAST) = 1
)
SELECT
  id AS "idUsuario",
  coalesce(contactid, 'N/A') AS "idContato",
  name AS "nomeCompleto",
  firstname AS "primeiroNome",
  lastname AS "ultimoNome",
  coalesce(aboutme, 'N/A') AS "sobre",
  coalesce(email, 'N/A') AS "email",
  coalesce(mobilephone, phone, 'N/A') AS "telefone",
  coalesce(phone, 'N/A') AS "outroTelefone",
  usertype AS "tipoDeUsuario",
  coalesce(department, 'N/A') AS "departamento",
  coalesce(division, 'N/A') AS "divisao",
  coalesce(gerencia__c, 'N/A') AS "gerencia",
  coalesce(matricula__c, 'N/A') AS "matricula",
  CASE WHEN isactive = 'true' THEN 'Ativo' WHEN isactive = 'false' THEN 'Inativo' ELSE 'N/A' END AS "ativoInativo",
  lastlogindate AS "ultimoLogin",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM u
