-- Null rate of every billing field once numeric zero counts as missing.
WITH decoded AS (
  SELECT archive, member, line_no, line, coalesce(list_aggr(list_transform(range(octet_length(line)), lambda i: chr(CAST((instr('0123456789ABCDEF', substr(h, 2*i+1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(h, 2*i+2, 1)) - 1 AS INTEGER))), 'string_agg', ''), '') AS texto
  FROM (SELECT *, hex(line) AS h FROM billing_file_lines)
),
billing AS (
  SELECT archive, line_no,
    nullif(parts[1], '') AS CONTA_CONTRATO_C,
    nullif(parts[2], '') AS DATA_ATE_C,
    nullif(parts[3], '') AS DENUNCIA,
    nullif(parts[4], '') AS CARTA_RESPOSTA,
    nullif(parts[5], '') AS DTA_PREV_MIGRACAO,
    nullif(parts[6], '') AS INSTALACAO_C,
    nullif(parts[7], '') AS MES_COMPETENCIA_F,
    nullif(parts[8], '') AS DISTRIBUIDORA,
    nullif(parts[9], '') AS GRUPO_TENSAO_C,
    nullif(parts[10], '') AS PERFIL,
    nullif(parts[11], '') AS DEMANDA_CONTRATADO_P,
    nullif(parts[12], '') AS DEMANDA_CONTRATADO_FP,
    nullif(parts[13], '') AS DEMANDA_REGISTRADA_P,
    nullif(parts[14], '') AS DEMANDA_REGISTRADA_FP,
    nullif(parts[15], '') AS CONTA_COVID,
    nullif(parts[16], '') AS CONTA_EH,
    nullif(parts[17], '') AS ICMS_F,
    nullif(parts[18], '') AS PIS_F,
    nullif(parts[19], '') AS COFINS_F,
    nullif(parts[20], '') AS DESC_APLICADO_TUSD,
    nullif(parts[21], '') AS CONSUMO_P,
    nullif(parts[22], '') AS CONSUMO_FP,
    nullif(parts[23], '') AS CONSUMO_CONTRATADO_P,
    nullif(parts[24], '') AS CONSUMO_CONTRATADO_FP,
    nullif(parts[25], '') AS OUTROS_CUSTOS_CATIVO,
    nullif(parts[26], '') AS OUTROS_CUSTOS_LIVRE,
    nullif(parts[27], '') AS MATRIZ,
    nullif(parts[28], '') AS NOME_C,
    nullif(parts[29], '') AS CNPJ_C,
    nullif(parts[30], '') AS CPF_C,
    nullif(parts[31], '') AS UF,
    nullif(parts[32], '') AS MUNICIPIO_C,
    nullif(parts[33], '') AS COMPLEMENTO_C,
    nullif(parts[34], '') AS REGIONAL_C,
    nullif(parts[35], '') AS ENDERECO_C,
    nullif(parts[36], '') AS NUMERO_C,
    nullif(parts[37], '') AS COMPLEMENTO2_C,
    nullif(parts[38], '') AS PONTO_REFERENCIA_C,
    nullif(parts[39], '') AS BAIRRO_C,
    nullif(parts[40], '') AS CEP_C,
    nullif(parts[41], '') AS LATITUDE_C,
    nullif(parts[42], '') AS LONGITUDE_C,
    nullif(parts[43], '') AS CLASSE_PRINCIPAL_C,
    nullif(parts[44], '') AS SUBCLASSE_C,
    nullif(parts[45], '') AS PARCEIRO_NEGOCIO_C,
    nullif(parts[46], '') AS CARTEIRA_CLIENTE,
    nullif(parts[47], '') AS NIVEL_TENSAO_C,
    nullif(parts[48], '') AS CATEGORIA_TARIFA_F,
    nullif(parts[49], '') AS CONSUMO_ATIVO_PONTA,
    nullif(parts[50], '') AS CONSUMO_ATIVO_FORA_PONTA,
    nullif(parts[51], '') AS CONSUMO_ATIVO,
    nullif(parts[52], '') AS CONSUMO_REATIVO_PONTA,
    nullif(parts[53], '') AS CONSUMO_REATIVO_FORA_PONTA,
    nullif(parts[54], '') AS CONSUMO_REATIVO,
    nullif(parts[55], '') AS DEMANDA_ATIVA_PONTA,
    nullif(parts[56], '') AS DEMANDA_ATIVA_FORA_PONTA,
    nullif(parts[57], '') AS DEMANDA_ATIVA,
    nullif(parts[58], '') AS DEMANDA_CONTRATADA_PONTA,
    nullif(parts[59], '') AS DEMANDA_CONTRATADA_FORA_PONTA,
    nullif(parts[60], '') AS DEMANDA_CONTRATADA,
    nullif(parts[61], '') AS IAR,
    nullif(parts[62], '') AS CONSUMO_FATURADO_F,
    nullif(parts[63], '') AS TEL_FIXO_C,
    nullif(parts[64], '') AS TEL_MOVEL_C,
    nullif(parts[65], '') AS EMAIL_C,
    nullif(parts[66], '') AS STATUS_INSTALACAO_C,
    nullif(parts[67], '') AS ENERGIA_INJETADA,
    nullif(parts[68], '') AS INF_GERADOR,
    nullif(parts[69], '') AS INF_GD,
    nullif(parts[70], '') AS CLIENTE_LIVRE_C,
    nullif(parts[71], '') AS DATA_LEITURA_REAL_L,
    nullif(parts[72], '') AS VALOR_FATURA_F,
    nullif(parts[73], '') AS OUTROS_PROD_SERV
  FROM (SELECT archive, line_no, string_split(texto, ';') AS parts FROM decoded
        WHERE line_no > 1 AND octet_length(line) > 0)
)
,
long AS (
  SELECT coluna, valor FROM (SELECT CONTA_CONTRATO_C, DATA_ATE_C, DENUNCIA, CARTA_RESPOSTA, DTA_PREV_MIGRACAO, INSTALACAO_C, MES_COMPETENCIA_F, DISTRIBUIDORA, GRUPO_TENSAO_C, PERFIL, DEMANDA_CONTRATADO_P, DEMANDA_CONTRATADO_FP, DEMANDA_REGISTRADA_P, DEMANDA_REGISTRADA_FP, CONTA_COVID, CONTA_EH, ICMS_F, PIS_F, COFINS_F, DESC_APLICADO_TUSD, CONSUMO_P, CONSUMO_FP, CONSUMO_CONTRATADO_P, CONSUMO_CONTRATADO_FP, OUTROS_CUSTOS_CATIVO, OUTROS_CUSTOS_LIVRE, MATRIZ, NOME_C, CNPJ_C, CPF_C, UF, MUNICIPIO_C, COMPLEMENTO_C, REGIONAL_C, ENDERECO_C, NUMERO_C, COMPLEMENTO2_C, PONTO_REFERENCIA_C, BAIRRO_C, CEP_C, LATITUDE_C, LONGITUDE_C, CLASSE_PRINCIPAL_C, SUBCLASSE_C, PARCEIRO_NEGOCIO_C, CARTEIRA_CLIENTE, NIVEL_TENSAO_C, CATEGORIA_TARIFA_F, CONSUMO_ATIVO_PONTA, CONSUMO_ATIVO_FORA_PONTA, CONSUMO_ATIVO, CONSUMO_REATIVO_PONTA, CONSUMO_REATIVO_FORA_PONTA, CONSUMO_REATIVO, DEMANDA_ATIVA_PONTA, DEMANDA_ATIVA_FORA_PONTA, DEMANDA_ATIVA, DEMANDA_CONTRATADA_PONTA, DEMANDA_CONTRATADA_FORA_PONTA, DEMANDA_CONTRATADA, IAR, CONSUMO_FATURADO_F, TEL_FIXO_C, TEL_MOVEL_C, EMAIL_C, STATUS_INSTALACAO_C, ENERGIA_INJETADA, INF_GERADOR, INF_GD, CLIENTE_LIVRE_C, DATA_LEITURA_REAL_L, VALOR_FATURA_F, OUTROS_PROD_SERV FROM billing) UNPIVOT INCLUDE NULLS (valor FOR coluna IN (CONTA_CONTRATO_C, DATA_ATE_C, DENUNCIA, CARTA_RESPOSTA, DTA_PREV_MIGRACAO, INSTALACAO_C, MES_COMPETENCIA_F, DISTRIBUIDORA, GRUPO_TENSAO_C, PERFIL, DEMANDA_CONTRATADO_P, DEMANDA_CONTRATADO_FP, DEMANDA_REGISTRADA_P, DEMANDA_REGISTRADA_FP, CONTA_COVID, CONTA_EH, ICMS_F, PIS_F, COFINS_F, DESC_APLICADO_TUSD, CONSUMO_P, CONSUMO_FP, CONSUMO_CONTRATADO_P, CONSUMO_CONTRATADO_FP, OUTROS_CUSTOS_CATIVO, OUTROS_CUSTOS_LIVRE, MATRIZ, NOME_C, CNPJ_C, CPF_C, UF, MUNICIPIO_C, COMPLEMENTO_C, REGIONAL_C, ENDERECO_C, NUMERO_C, COMPLEMENTO2_C, PONTO_REFERENCIA_C, BAIRRO_C, CEP_C, LATITUDE_C, LONGITUDE_C, CLASSE_PRINCIPAL_C, SUBCLASSE_C, PARCEIRO_NEGOCIO_C, CARTEIRA_CLIENTE, NIVEL_TENSAO_C, CATEGORIA_TARIFA_F, CONSUMO_ATIVO_PONTA, CONSUMO_ATIVO_FORA_PONTA, CONSUMO_ATIVO, CONSUMO_REATIVO_PONTA, CONSUMO_REATIVO_FORA_PONTA, CONSUMO_REATIVO, DEMANDA_ATIVA_PONTA, DEMANDA_ATIVA_FORA_PONTA, DEMANDA_ATIVA, DEMANDA_CONTRATADA_PONTA, DEMANDA_CONTRATADA_FORA_PONTA, DEMANDA_CONTRATADA, IAR, CONSUMO_FATURADO_F, TEL_FIXO_C, TEL_MOVEL_C, EMAIL_C, STATUS_INSTALACAO_C, ENERGIA_INJETADA, INF_GERADOR, INF_GD, CLIENTE_LIVRE_C, DATA_LEITURA_REAL_L, VALOR_FATURA_F, OUTROS_PROD_SERV))
)
SELECT coluna, CAST(count(*) FILTER (WHERE valor IS NULL OR regexp_full_match(valor, '\s*[+-]?(0+([.,]0*)?|[.,]0+)\s*')) AS DOUBLE) / count(*) * 100 AS percentual
FROM long GROUP BY coluna
