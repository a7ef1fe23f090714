-- Contact dimension: newest version per id, phone fallback and defaults.
WITH c AS (
  SELECT * FROM crm_contact
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, name DESC NULLS LAST, salutation DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, title DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, mailingstreet DESC NULLS LAST, mailingcity DESC NULLS LAST, mailingstate DESC NULLS LAST, mailingpostalcode DESC NULLS LAST, mailingcountry DESC NULLS LAST, carteira__c DESC NULLS LAST, regional__c DESC NULLS LAST, department DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
)
SELECT
  id AS "idContato",
  accountid AS "idConta",
  coalesce(title, 'N/A') AS "titulo",
  coalesce(salutation, 'N/A') AS "saudacao",
  name AS "nomeCompleto",
  coalesce(firstname, 'N/A') AS "primeiroNome",
  coalesce(lastname, 'N/A') AS "ultimoNome",
  coalesce(email, 'N/A') AS "email",
  coalesce(mobilephone, phone, 'N/A') AS "telefone",
  coalesce(phone, 'N/A') AS "outroTelefone",
  coalesce(mailingstreet, 'N/A') AS "endereco",
  coalesce(mailingcity, 'N/A') AS "cidade",
  coalesce(mailingstate, 'N/A') AS "estado",
  coalesce(mailingpostalcode, 'N/A') AS "cep",
  coalesce(mailingcountry, 'N/A') AS "pais",
  coalesce(carteira__c, 'N/A') AS "carteira",
  coalesce(regional__c, 'N/A') AS "regional",
  coalesce(department, 'N/A') AS "departamento",
  coalesce(lastactivitydate, 'N/A') AS "ultimaAtividade",
  CASE WHEN isdeleted = 'true' THEN 'SIM' WHEN isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM c
