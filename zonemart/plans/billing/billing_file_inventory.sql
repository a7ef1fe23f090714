-- One row per landed billing archive with line counts and header check.
WITH decoded AS (
  SELECT archive, member, line_no, line, coalesce(list_aggr(list_transform(range(octet_length(line)), lambda i: chr(CAST((instr('0123456789ABCDEF', substr(h, 2*i+1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(h, 2*i+2, 1)) - 1 AS INTEGER))), 'string_agg', ''), '') AS texto
  FROM (SELECT *, hex(line) AS h FROM billing_file_lines)
)
SELECT archive, max(member) AS member,
  CAST(try_strptime(regexp_extract(archive, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') AS TIMESTAMP) AS chegada,
  count(*) AS linhas,
  count(*) FILTER (WHERE octet_length(line) = 0) AS vazias,
  count(*) FILTER (WHERE line_no <> 1 AND octet_length(line) > 0 AND len(string_split(texto, ';')) <> 73) AS fora_do_padrao,
  coalesce(bool_or(line_no = 1 AND texto = 'CONTA_CONTRATO_C;DATA_ATE_C;DENUNCIA;CARTA_RESPOSTA;DTA_PREV_MIGRACAO;INSTALACAO_C;MES_COMPETENCIA_F;DISTRIBUIDORA;GRUPO_TENSAO_C;PERFIL;DEMANDA_CONTRATADO_P;DEMANDA_CONTRATADO_FP;DEMANDA_REGISTRADA_P;DEMANDA_REGISTRADA_FP;CONTA_COVID;CONTA_EH;ICMS_F;PIS_F;COFINS_F;DESC_APLICADO_TUSD;CONSUMO_P;CONSUMO_FP;CONSUMO_CONTRATADO_P;CONSUMO_CONTRATADO_FP;OUTROS_CUSTOS_CATIVO;OUTROS_CUSTOS_LIVRE;MATRIZ;NOME_C;CNPJ_C;CPF_C;UF;MUNICIPIO_C;COMPLEMENTO_C;REGIONAL_C;ENDERECO_C;NUMERO_C;COMPLEMENTO2_C;PONTO_REFERENCIA_C;BAIRRO_C;CEP_C;LATITUDE_C;LONGITUDE_C;CLASSE_PRINCIPAL_C;SUBCLASSE_C;PARCEIRO_NEGOCIO_C;CARTEIRA_CLIENTE;NIVEL_TENSAO_C;CATEGORIA_TARIFA_F;CONSUMO_ATIVO_PONTA;CONSUMO_ATIVO_FORA_PONTA;CONSUMO_ATIVO;CONSUMO_REATIVO_PONTA;CONSUMO_REATIVO_FORA_PONTA;CONSUMO_REATIVO;DEMANDA_ATIVA_PONTA;DEMANDA_ATIVA_FORA_PONTA;DEMANDA_ATIVA;DEMANDA_CONTRATADA_PONTA;DEMANDA_CONTRATADA_FORA_PONTA;DEMANDA_CONTRATADA;IAR;CONSUMO_FATURADO_F;TEL_FIXO_C;TEL_MOVEL_C;EMAIL_C;STATUS_INSTALACAO_C;ENERGIA_INJETADA;INF_GERADOR;INF_GD;CLIENTE_LIVRE_C;DATA_LEITURA_REAL_L;VALOR_FATURA_F;OUTROS_PROD_SERV'), false) AS cabecalho_ok
FROM decoded
GROUP BY archive
