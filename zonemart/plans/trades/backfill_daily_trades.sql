-- Backfill of the whole landed range: every report row tagged with its run date.
SELECT
  negocio AS "Negocio",
  entrega AS "Entrega",
  unidade_de_negocio AS "Unidade_de_negocio",
  tipo_de_operacao AS "Tipo_de_operacao",
  natureza_de_operacao AS "Natureza_de_operacao",
  empresa_responsavel AS "Empresa_Responsavel",
  negociante AS "Negociante",
  operador AS "Operador",
  origem_da_operacao AS "Origem_da_operacao",
  possui_ajuste_de_volume AS "Possui_ajuste_de_volume",
  submercado AS "Submercado",
  possui_ajuste_de_submercado AS "Possui_ajuste_de_submercado",
  fonte_de_energia AS "Fonte_de_energia",
  classificacao AS "Classificacao",
  tipo_de_modulacao AS "Tipo_de_modulacao",
  flexibilidade_mensal AS "Flexibilidade_mensal",
  volume_diferenciado_por_periodo AS "Volume_diferenciado_por_periodo",
  condicao_de_pagamento AS "Condicao_de_pagamento",
  observacao_financeiro AS "Observacao_Financeiro",
  preco_diferenciado_por_periodo AS "Preco_diferenciado_por_periodo",
  possui_ajuste_de_preco AS "Possui_ajuste_de_preco",
  flexibilidade_de_preco AS "Flexibilidade_de_preco",
  tipo_de_spread AS "Tipo_de_Spread",
  indice AS "Indice",
  indice_de_reajuste AS "Indice_de_reajuste",
  observacoes AS "Observacoes",
  cnpj_da_parte AS "CNPJ_da_parte",
  cnpj_da_contraparte AS "CNPJ_da_contraparte",
  parte_codigo_perfil AS "Parte_Codigo_Perfil",
  contraparte_codigo_perfil AS "Contraparte_Codigo_Perfil",
  data_de_criacao AS "Data_de_criacao",
  data_do_fornecimento AS "Data_do_fornecimento",
  inicio_do_fornecimento AS "Inicio_do_fornecimento",
  fim_do_fornecimento AS "Fim_do_fornecimento",
  data_base AS "Data_base",
  data_do_1o_reajuste AS "Data_do_1o_reajuste",
  contrato_ccee AS "Contrato_CCEE",
  volume_previsto_mwm AS "Volume_previsto_MWm",
  volume_previsto_mwh AS "Volume_previsto_MWh",
  volume_ajustado_mwm AS "Volume_ajustado_MWm",
  volume_ajustado_mwh AS "Volume_ajustado_MWh",
  retusd AS "RETUSD",
  flexibilidade_superior AS "Flexibilidade_superior",
  flexibilidade_inferior AS "Flexibilidade_inferior",
  preco_previsto AS "Preco_previsto",
  preco_ajustado AS "Preco_ajustado",
  spread AS "Spread",
  piso_da_flexibilidade_de_preco AS "Piso_da_flexibilidade_de_preco",
  teto_da_flexibilidade_de_preco AS "Teto_da_flexibilidade_de_preco",
  valor_nf AS "Valor_NF",
  pld AS "PLD",
  agio AS "Agio",
  codigo_integracao AS "Codigo_Integracao",
  parte_perfil AS "Parte_Perfil",
  contraparte_perfil AS "Contraparte_perfil",
  TIMESTAMP '2025-01-01 00:00:00' AS data_hora_processamento,
  try_strptime(regexp_extract(source_file, 'trading/daily_report/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE AS data_execucao
FROM trade_report
