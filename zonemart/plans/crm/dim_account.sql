-- Account dimension: newest non-distributor accounts with parent, region, representative and record type.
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
