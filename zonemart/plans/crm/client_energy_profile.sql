-- Accounts, invoices and energy deliveries of every company tax id.
WITH decoded AS (
  SELECT archive, line_no, line, coalesce(list_aggr(list_transform(range(octet_length(line)), lambda i: chr(CAST((instr('0123456789ABCDEF', substr(h, 2*i+1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(h, 2*i+2, 1)) - 1 AS INTEGER))), 'string_agg', ''), '') AS texto
  FROM (SELECT *, hex(line) AS h FROM billing_file_lines)
), invoices AS (
  SELECT archive, line_no, nullif(parts[29], '') AS CNPJ_C, nullif(parts[72], '') AS VALOR_FATURA_F
  FROM (SELECT archive, line_no, string_split(texto, ';') AS parts FROM decoded WHERE line_no > 1 AND octet_length(line) > 0)
  WHERE nullif(parts[6], '') IS NOT NULL AND nullif(parts[7], '') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY parts[6], parts[7] ORDER BY archive DESC, line_no DESC) = 1
), accounts AS (
  SELECT regexp_replace(cnpj__c, '[^0-9]', '', 'g') AS cnpj FROM (SELECT * FROM crm_account
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, createddate DESC NULLS LAST, isdeleted DESC NULLS LAST, recordtypeid DESC NULLS LAST, parentid DESC NULLS LAST, regionalpesquisa__c DESC NULLS LAST, contato_representante__c DESC NULLS LAST, conta_contrato__c DESC NULLS LAST, natureza_da_unidade_consumidora__c DESC NULLS LAST, accountsource DESC NULLS LAST, status__c DESC NULLS LAST, cnpj__c DESC NULLS LAST, razao_social__c DESC NULLS LAST, nome_fantasia__c DESC NULLS LAST, cpf__c DESC NULLS LAST, billingstreet DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, billingpostalcode DESC NULLS LAST, shippingcity DESC NULLS LAST, shippingstate DESC NULLS LAST, email__c DESC NULLS LAST, phone DESC NULLS LAST, classe_de_tensao__c DESC NULLS LAST, modalidade_tarifaria__c DESC NULLS LAST, submercado__c DESC NULLS LAST, fornecedor_de_energia__c DESC NULLS LAST, numero_de_ucs__c DESC NULLS LAST, numberofemployees DESC NULLS LAST, iar__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, demanda_total_kw__c DESC NULLS LAST, ispartner DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, observacoes_gerais__c DESC NULLS LAST) = 1)
), deliveries AS (
  SELECT regexp_replace(cnpj_da_parte, '[^0-9]', '', 'g') AS a, regexp_replace(cnpj_da_contraparte, '[^0-9]', '', 'g') AS b, volume_ajustado_mwh AS v
  FROM trade_report
  QUALIFY row_number() OVER (PARTITION BY negocio, strftime(data_do_fornecimento, '%Y-%m') ORDER BY source_file DESC,
    CAST(volume_ajustado_mwh AS VARCHAR) DESC NULLS LAST, cnpj_da_parte DESC NULLS LAST, cnpj_da_contraparte DESC NULLS LAST) = 1
), every AS (
  SELECT cnpj, 1 AS conta, 0 AS fatura, NULL AS valor, 0 AS entrega, NULL AS mwh FROM accounts
  UNION ALL SELECT regexp_replace(CNPJ_C, '[^0-9]', '', 'g'), 0, 1, TRY_CAST(VALOR_FATURA_F AS DOUBLE), 0, NULL FROM invoices
  UNION ALL SELECT a, 0, 0, NULL, 1, v FROM deliveries
  UNION ALL SELECT b, 0, 0, NULL, 1, v FROM deliveries WHERE a IS DISTINCT FROM b
)
SELECT cnpj, sum(conta) AS contas, sum(fatura) AS faturas, sum(valor) AS valor_faturado, sum(entrega) AS entregas, sum(mwh) AS contratado_mwh
FROM every WHERE length(cnpj) = 14 GROUP BY cnpj
