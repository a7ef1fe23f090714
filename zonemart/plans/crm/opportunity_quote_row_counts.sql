-- Row counts of both inputs, the full join and the output.
WITH o AS (
  SELECT * FROM crm_opportunity
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, accountid DESC NULLS LAST, recordtypeid DESC NULLS LAST, ownerid DESC NULLS LAST, stagename DESC NULLS LAST, isclosed DESC NULLS LAST, iswon DESC NULLS LAST, isdeleted DESC NULLS LAST, amount DESC NULLS LAST, probability DESC NULLS LAST, closedate DESC NULLS LAST, createddate DESC NULLS LAST, type DESC NULLS LAST, leadsource DESC NULLS LAST, regional__c DESC NULLS LAST, submercado__c DESC NULLS LAST, distribuidora__c DESC NULLS LAST, tipo_cliente__c DESC NULLS LAST, volume_mwm__c DESC NULLS LAST, consumo_total_kwh__c DESC NULLS LAST, ageindays DESC NULLS LAST, fiscalyear DESC NULLS LAST, fiscalquarter DESC NULLS LAST, numeroproposta__c DESC NULLS LAST, inicio_de_suprimento__c DESC NULLS LAST, fim_de_suprimento__c DESC NULLS LAST, description DESC NULLS LAST) = 1
),
q AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
),
j AS (SELECT count(*) AS n FROM q FULL OUTER JOIN o ON q.opportunityid = o.id)
SELECT 'oportunidades' AS etapa, (SELECT count(*) FROM o) AS linhas
UNION ALL SELECT 'cotacoes', (SELECT count(*) FROM q)
UNION ALL SELECT 'juncao', n FROM j
UNION ALL SELECT 'saida', n FROM j
