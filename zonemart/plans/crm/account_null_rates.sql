-- Percentage of NULLs per column of the current account state.
WITH a AS (
  SELECT * FROM crm_account
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, createddate DESC NULLS LAST, isdeleted DESC NULLS LAST, recordtypeid DESC NULLS LAST, parentid DESC NULLS LAST, regionalpesquisa__c DESC NULLS LAST, contato_representante__c DESC NULLS LAST, conta_contrato__c DESC NULLS LAST, natureza_da_unidade_consumidora__c DESC NULLS LAST, accountsource DESC NULLS LAST, status__c DESC NULLS LAST, cnpj__c DESC NULLS LAST, razao_social__c DESC NULLS LAST, nome_fantasia__c DESC NULLS LAST, cpf__c DESC NULLS LAST, billingstreet DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, billingpostalcode DESC NULLS LAST, shippingcity DESC NULLS LAST, shippingstate DESC NULLS LAST, email__c DESC NULLS LAST, phone DESC NULLS LAST, classe_de_tensao__c DESC NULLS LAST, modalidade_tarifaria__c DESC NULLS LAST, submercado__c DESC NULLS LAST, fornecedor_de_energia__c DESC NULLS LAST, numero_de_ucs__c DESC NULLS LAST, numberofemployees DESC NULLS LAST, iar__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, demanda_total_kw__c DESC NULLS LAST, ispartner DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, observacoes_gerais__c DESC NULLS LAST) = 1
),
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE name IS NULL) AS name, count(*) FILTER (WHERE createddate IS NULL) AS createddate, count(*) FILTER (WHERE lastmodifieddate IS NULL) AS lastmodifieddate, count(*) FILTER (WHERE isdeleted IS NULL) AS isdeleted, count(*) FILTER (WHERE recordtypeid IS NULL) AS recordtypeid, count(*) FILTER (WHERE parentid IS NULL) AS parentid, count(*) FILTER (WHERE regionalpesquisa__c IS NULL) AS regionalpesquisa__c, count(*) FILTER (WHERE contato_representante__c IS NULL) AS contato_representante__c, count(*) FILTER (WHERE conta_contrato__c IS NULL) AS conta_contrato__c, count(*) FILTER (WHERE natureza_da_unidade_consumidora__c IS NULL) AS natureza_da_unidade_consumidora__c, count(*) FILTER (WHERE accountsource IS NULL) AS accountsource, count(*) FILTER (WHERE status__c IS NULL) AS status__c, count(*) FILTER (WHERE cnpj__c IS NULL) AS cnpj__c, count(*) FILTER (WHERE razao_social__c IS NULL) AS razao_social__c, count(*) FILTER (WHERE nome_fantasia__c IS NULL) AS nome_fantasia__c, count(*) FILTER (WHERE cpf__c IS NULL) AS cpf__c, count(*) FILTER (WHERE billingstreet IS NULL) AS billingstreet, count(*) FILTER (WHERE billingcity IS NULL) AS billingcity, count(*) FILTER (WHERE billingstate IS NULL) AS billingstate, count(*) FILTER (WHERE billingpostalcode IS NULL) AS billingpostalcode, count(*) FILTER (WHERE shippingcity IS NULL) AS shippingcity, count(*) FILTER (WHERE shippingstate IS NULL) AS shippingstate, count(*) FILTER (WHERE email__c IS NULL) AS email__c, count(*) FILTER (WHERE phone IS NULL) AS phone, count(*) FILTER (WHERE classe_de_tensao__c IS NULL) AS classe_de_tensao__c, count(*) FILTER (WHERE modalidade_tarifaria__c IS NULL) AS modalidade_tarifaria__c, count(*) FILTER (WHERE submercado__c IS NULL) AS submercado__c, count(*) FILTER (WHERE fornecedor_de_energia__c IS NULL) AS fornecedor_de_energia__c, count(*) FILTER (WHERE numero_de_ucs__c IS NULL) AS numero_de_ucs__c, count(*) FILTER (WHERE numberofemployees IS NULL) AS numberofemployees, count(*) FILTER (WHERE iar__c IS NULL) AS iar__c, count(*) FILTER (WHERE volume_mwm__c IS NULL) AS volume_mwm__c, count(*) FILTER (WHERE consumo_total_kwh__c IS NULL) AS consumo_total_kwh__c, count(*) FILTER (WHERE demanda_total_kw__c IS NULL) AS demanda_total_kw__c, count(*) FILTER (WHERE ispartner IS NULL) AS ispartner, count(*) FILTER (WHERE cliente_vip__c IS NULL) AS cliente_vip__c, count(*) FILTER (WHERE observacoes_gerais__c IS NULL) AS observacoes_gerais__c, count(*) FILTER (WHERE source_file IS NULL) AS source_file FROM a)
SELECT coluna, CAST(nulos AS DOUBLE) / total * 100 AS percentual
FROM (UNPIVOT (SELECT * EXCLUDE (total), total FROM n) ON id, name, createddate, lastmodifieddate, isdeleted, recordtypeid, parentid, regionalpesquisa__c, contato_representante__c, conta_contrato__c, natureza_da_unidade_consumidora__c, accountsource, status__c, cnpj__c, razao_social__c, nome_fantasia__c, cpf__c, billingstreet, billingcity, billingstate, billingpostalcode, shippingcity, shippingstate, email__c, phone, classe_de_tensao__c, modalidade_tarifaria__c, submercado__c, fornecedor_de_energia__c, numero_de_ucs__c, numberofemployees, iar__c, volume_mwm__c, consumo_total_kwh__c, demanda_total_kw__c, ispartner, cliente_vip__c, observacoes_gerais__c, source_file INTO NAME coluna VALUE nulos)
