-- Current state of every quote, all source columns, stamped.
WITH q AS (
  SELECT * FROM crm_quote
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, source_file DESC NULLS LAST, name DESC NULLS LAST, opportunityid DESC NULLS LAST, accountid DESC NULLS LAST, ownerid DESC NULLS LAST, recordtypeid DESC NULLS LAST, status DESC NULLS LAST, createddate DESC NULLS LAST, expirationdate DESC NULLS LAST, grandtotal DESC NULLS LAST, subtotal DESC NULLS LAST, totalprice DESC NULLS LAST, quotenumber DESC NULLS LAST, lineitemcount DESC NULLS LAST, discount DESC NULLS LAST, preco_medio_venda__c DESC NULLS LAST, volume_mwm_de_energia__c DESC NULLS LAST, de_desconto_ofertado__c DESC NULLS LAST, submercado__c DESC NULLS LAST, tipo_cotacao__c DESC NULLS LAST, modalidade_de_negocio__c DESC NULLS LAST, isdeleted DESC NULLS LAST, issyncing DESC NULLS LAST, cliente_vip__c DESC NULLS LAST, billingcity DESC NULLS LAST, billingstate DESC NULLS LAST, description DESC NULLS LAST) = 1
)
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS "datahoraPreProcessamento" FROM q
