-- Rows written by each step of the star-schema rebuild: each step's own result count.
SELECT 'ods_current_opportunity' AS tabela, (SELECT count(*) FROM (
WITH o AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
)
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS "datahoraPreProcessamento" FROM o
)) AS linhas
UNION ALL
SELECT 'ods_current_quote' AS tabela, (SELECT count(*) FROM (
WITH q AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
)
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS "datahoraPreProcessamento" FROM q
)) AS linhas
UNION ALL
SELECT 'dim_region' AS tabela, (SELECT count(*) FROM (
WITH r AS (
  SELECT * FROM crm_region
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, distribuidora__c DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
)
SELECT
  id AS "idRegional",
  name AS "nomeRegional",
  coalesce(distribuidora__c, 'N/A') AS "distribuidora",
  coalesce(lastactivitydate, 'N/A') AS "ultimaAtividade",
  CASE WHEN isdeleted = 'true' THEN 'SIM' WHEN isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM r
)) AS linhas
UNION ALL
SELECT 'dim_record_type' AS tabela, (SELECT count(*) FROM (
WITH t AS (
  SELECT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, sobjecttype DESC NULLS LAST, isactive DESC NULLS LAST) = 1
)
SELECT
  id AS "idTipodeRegistro",
  name AS "nomeTipodeRegistro",
  coalesce(description, 'N/A') AS "descricao",
  coalesce(sobjecttype, 'N/A') AS "tipodeObjeto",
  CASE WHEN isactive = 'true' THEN 'Ativo' WHEN isactive = 'false' THEN 'Inativo' ELSE 'N/A' END AS "ativoInativo",
  lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM t
)) AS linhas
UNION ALL
SELECT 'dim_user' AS tabela, (SELECT count(*) FROM (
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
)) AS linhas
UNION ALL
SELECT 'dim_contact' AS tabela, (SELECT count(*) FROM (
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
)) AS linhas
UNION ALL
SELECT 'dim_distributor' AS tabela, (SELECT count(*) FROM (
WITH a AS (
  SELECT * FROM crm_account
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, createddate DESC NULLS LAST, isdeleted DESC NULLS LAST, recordtypeid DESC NULLS LAST, parentid DESC NULLS LAST, regionalpesquisa__c DESC NULLS LAST, contato_representante__c DESC NULLS LAST, conta_contrato__c DESC NULLS LAST, natureza_da_unidade_consumidora__c DESC NULLS LAST, accountsource DESC NULLS LAST, status__c DESC NULLS LAST, cnpj__c DESC NULLS LAST, razao_social__c DESC NULLS LAST, nome_fantasia__c DESC NULLS LAST, cpf__c DESC NULLS LAST, billingstreet DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, billingpostalcode DESC NULLS LAST, shippingcity DESC NULLS LAST, shippingstate DESC NULLS LAST, email__c DESC NULLS LAST, phone DESC NULLS LAST, classe_de_tensao__c DESC NULLS LAST, modalidade_tarifaria__c DESC NULLS LAST, submercado__c DESC NULLS LAST, fornecedor_de_energia__c DESC NULLS LAST, numero_de_ucs__c DESC NULLS LAST, numberofemployees DESC NULLS LAST, iar__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, demanda_total_kw__c DESC NULLS LAST, ispartner DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, observacoes_gerais__c DESC NULLS LAST) = 1
),
t AS (
  SELECT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, sobjecttype DESC NULLS LAST, isactive DESC NULLS LAST) = 1
),
type_ids AS (SELECT DISTINCT id AS type_id FROM t WHERE name = 'Distribuidora' AND sobjecttype = 'Account')
SELECT
  id AS "idDistribuidora",
  name AS "nomeDistribuidora",
  coalesce(cnpj__c, 'N/A') AS "cnpjDistribuidora",
  coalesce(shippingcity, 'N/A') AS "cidadeDistribuidora",
  coalesce(shippingstate, 'N/A') AS "estadoDistribuidora",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento"
FROM a
WHERE recordtypeid IN (SELECT type_id FROM type_ids)
)) AS linhas
UNION ALL
SELECT 'dim_account' AS tabela, (SELECT count(*) FROM (
WITH a AS (
  SELECT * FROM crm_account
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, createddate DESC NULLS LAST, isdeleted DESC NULLS LAST, recordtypeid DESC NULLS LAST, parentid DESC NULLS LAST, regionalpesquisa__c DESC NULLS LAST, contato_representante__c DESC NULLS LAST, conta_contrato__c DESC NULLS LAST, natureza_da_unidade_consumidora__c DESC NULLS LAST, accountsource DESC NULLS LAST, status__c DESC NULLS LAST, cnpj__c DESC NULLS LAST, razao_social__c DESC NULLS LAST, nome_fantasia__c DESC NULLS LAST, cpf__c DESC NULLS LAST, billingstreet DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, billingpostalcode DESC NULLS LAST, shippingcity DESC NULLS LAST, shippingstate DESC NULLS LAST, email__c DESC NULLS LAST, phone DESC NULLS LAST, classe_de_tensao__c DESC NULLS LAST, modalidade_tarifaria__c DESC NULLS LAST, submercado__c DESC NULLS LAST, fornecedor_de_energia__c DESC NULLS LAST, numero_de_ucs__c DESC NULLS LAST, numberofemployees DESC NULLS LAST, iar__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, demanda_total_kw__c DESC NULLS LAST, ispartner DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, observacoes_gerais__c DESC NULLS LAST) = 1
),
r AS (
  SELECT * FROM crm_region
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, distribuidora__c DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
),
c AS (
  SELECT * FROM crm_contact
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, accountid DESC NULLS LAST, name DESC NULLS LAST, salutation DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, title DESC NULLS LAST, email DESC NULLS LAST, mobilephone DESC NULLS LAST, phone DESC NULLS LAST, mailingstreet DESC NULLS LAST, mailingcity DESC NULLS LAST, mailingstate DESC NULLS LAST, mailingpostalcode DESC NULLS LAST, mailingcountry DESC NULLS LAST, carteira__c DESC NULLS LAST, regional__c DESC NULLS LAST, department DESC NULLS LAST, lastactivitydate DESC NULLS LAST, isdeleted DESC NULLS LAST, createddate DESC NULLS LAST) = 1
),
t AS (
  SELECT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, sobjecttype DESC NULLS LAST, isactive DESC NULLS LAST) = 1
),
type_ids AS (SELECT DISTINCT id AS type_id FROM t WHERE name = 'Distribuidora' AND sobjecttype = 'Account')
SELECT
  a.id AS "idConta",
  a.name AS "nomeConta",
  coalesce(a.conta_contrato__c, 'N/A') AS "contaContrato",
  coalesce(a.natureza_da_unidade_consumidora__c, 'N/A') AS "naturezaDaUc",
  coalesce(a.accountsource, 'N/A') AS "origemConta",
  coalesce(a.status__c, 'N/A') AS "statusConta",
  coalesce(a.cnpj__c, 'N/A') AS "cnpj",
  coalesce(a.razao_social__c, 'N/A') AS "razaoSocial",
  coalesce(a.nome_fantasia__c, 'N/A') AS "nomeFantasia",
  coalesce(a.cpf__c, 'N/A') AS "cpf",
  coalesce(a.billingstreet, 'N/A') AS "enderecoCobranca",
  coalesce(a.billingcity, 'N/A') AS "cidadeCobranca",
  coalesce(a.billingstate, 'N/A') AS "ufCobranca",
  coalesce(a.billingpostalcode, 'N/A') AS "cepCobranca",
  coalesce(a.shippingcity, 'N/A') AS "cidadeFornecimento",
  coalesce(a.shippingstate, 'N/A') AS "ufFornecimento",
  coalesce(a.email__c, 'N/A') AS "email",
  coalesce(a.phone, 'N/A') AS "telefone",
  CASE WHEN regexp_full_match(a.numero_de_ucs__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(a.numero_de_ucs__c, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(a.numero_de_ucs__c, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "numeroUcs",
  CASE WHEN regexp_full_match(a.numberofemployees, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(a.numberofemployees, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(a.numberofemployees, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "quantFuncionarios",
  CASE WHEN a.ispartner = 'true' THEN 'SIM' WHEN a.ispartner = 'false' THEN 'NAO' ELSE 'N/A' END AS "parceiro",
  CASE WHEN a.cliente_vip__c = 'true' THEN 'SIM' WHEN a.cliente_vip__c = 'false' THEN 'NAO' ELSE 'N/A' END AS "clienteVip",
  coalesce(a.classe_de_tensao__c, 'N/A') AS "classeTensao",
  coalesce(a.modalidade_tarifaria__c, 'N/A') AS "modalidadeTarifaria",
  coalesce(a.fornecedor_de_energia__c, 'N/A') AS "fornecedorDeEnergia",
  coalesce(a.submercado__c, 'N/A') AS "submercado",
  CASE WHEN regexp_full_match(a.iar__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(a.iar__c) AS FLOAT) END AS "iar",
  CASE WHEN regexp_full_match(a.volume_mwm__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(a.volume_mwm__c) AS FLOAT) END AS "volumeMwm",
  CASE WHEN regexp_full_match(a.consumo_total_kwh__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(a.consumo_total_kwh__c) AS FLOAT) END AS "consumoTotalKwh",
  CASE WHEN regexp_full_match(a.demanda_total_kw__c, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(a.demanda_total_kw__c) AS FLOAT) END AS "demandaTotalKw",
  coalesce(a.observacoes_gerais__c, 'N/A') AS "observacoes",
  CASE WHEN a.isdeleted = 'true' THEN 'SIM' WHEN a.isdeleted = 'false' THEN 'NAO' ELSE 'N/A' END AS "foiDeletado",
  a.lastmodifieddate AS "dataUltimaModificacao",
  TIMESTAMP '2025-01-01 00:00:00' AS "datahoraProcessamento",
  p.id AS "idContaPai",
  p.name AS "nomeContaPai",
  p.cnpj__c AS "cnpjContaPai",
  r.name AS "nomeRegional",
  c.name AS "nomeCompleto",
  t.name AS "nomeTipodeRegistro"
FROM a
LEFT JOIN a AS p ON a.parentid = p.id
LEFT JOIN r ON a.regionalpesquisa__c = r.id
LEFT JOIN c ON a.contato_representante__c = c.id
LEFT JOIN t ON a.recordtypeid = t.id
WHERE a.recordtypeid IS NOT NULL AND a.recordtypeid NOT IN (SELECT type_id FROM type_ids)
)) AS linhas
UNION ALL
SELECT 'dim_task' AS tabela, (SELECT count(*) FROM (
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
)) AS linhas
UNION ALL
SELECT 'dim_appointment' AS tabela, (SELECT count(*) FROM (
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
)) AS linhas
UNION ALL
SELECT 'dim_appointment_links' AS tabela, (SELECT count(*) FROM (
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
)) AS linhas
UNION ALL
SELECT 'fact_activity' AS tabela, (SELECT count(*) FROM (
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
)) AS linhas
UNION ALL
SELECT 'opportunity_quote_pairs' AS tabela, (SELECT count(*) FROM (
WITH o AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
),
q AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
)
SELECT
  coalesce(q.id, 'semCotacao') || '_' || coalesce(o.id, 'semOportunidade') AS "chave",
  coalesce(o.id, 'N/A') AS "idOportunidade",
  coalesce(q.id, 'N/A') AS "idCotacao",
  coalesce(o.name, 'N/A') AS "nomeOportunidade",
  coalesce(o.stagename, 'N/A') AS "estagio",
  CASE WHEN o.iswon = 'true' THEN 'SIM' WHEN o.iswon = 'false' THEN 'NÃO' ELSE 'N/A' END AS "ganho",
  CASE WHEN regexp_full_match(o.amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(o.amount) AS FLOAT) END AS "valorOportunidade",
  CASE WHEN regexp_full_match(q.grandtotal, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.grandtotal) AS FLOAT) END AS "totalCotacao",
  CASE WHEN regexp_full_match(q.subtotal, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN TRY_CAST(CASE WHEN replace(replace(regexp_extract(q.subtotal, '^\s*([+-]?[0-9]*)', 1), '+', ''), '-', '') = '' THEN '0' ELSE regexp_extract(q.subtotal, '^\s*([+-]?[0-9]*)', 1) END AS INTEGER) END AS "subtotal",
  CASE WHEN regexp_full_match(q.quotenumber, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(q.quotenumber) AS FLOAT) END AS "numeroCotacao",
  CASE WHEN o.id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' END AS "datahoraPreProcessamento"
FROM q FULL OUTER JOIN o ON q.opportunityid = o.id
)) AS linhas
