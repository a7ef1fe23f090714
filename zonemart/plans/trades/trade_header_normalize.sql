-- Trusted name of every trade-report header, by the normalisation rule.
WITH h AS (
  SELECT CAST(ordinal_position AS INTEGER) AS posicao, column_name AS origem,
    trim(regexp_replace(replace(strip_accents(column_name), '%', 'Perc'), '[^A-Za-z0-9]+', '_', 'g'), '_') AS base
  FROM information_schema.columns WHERE table_name = 'trade_report'
),
canonical(name) AS (VALUES ('Negocio'), ('Entrega'), ('Unidade_de_negocio'), ('Tipo_de_operacao'), ('Natureza_de_operacao'), ('Empresa_Responsavel'), ('Negociante'), ('Operador'), ('Origem_da_operacao'), ('Possui_ajuste_de_volume'), ('Submercado'), ('Possui_ajuste_de_submercado'), ('Fonte_de_energia'), ('Classificacao'), ('Tipo_de_modulacao'), ('Flexibilidade_mensal'), ('Volume_diferenciado_por_periodo'), ('Condicao_de_pagamento'), ('Observacao_Financeiro'), ('Preco_diferenciado_por_periodo'), ('Possui_ajuste_de_preco'), ('Flexibilidade_de_preco'), ('Tipo_de_Spread'), ('Indice'), ('Indice_de_reajuste'), ('Observacoes'), ('CNPJ_da_parte'), ('CNPJ_da_contraparte'), ('Parte_Codigo_Perfil'), ('Contraparte_Codigo_Perfil'), ('Data_de_criacao'), ('Data_do_fornecimento'), ('Inicio_do_fornecimento'), ('Fim_do_fornecimento'), ('Data_base'), ('Data_do_1o_reajuste'), ('Contrato_CCEE'), ('Volume_previsto_MWm'), ('Volume_previsto_MWh'), ('Volume_ajustado_MWm'), ('Volume_ajustado_MWh'), ('RETUSD'), ('Flexibilidade_superior'), ('Flexibilidade_inferior'), ('Preco_previsto'), ('Preco_ajustado'), ('Spread'), ('Piso_da_flexibilidade_de_preco'), ('Teto_da_flexibilidade_de_preco'), ('Valor_NF'), ('PLD'), ('Agio'), ('Codigo_Integracao'), ('Parte_Perfil'), ('Contraparte_perfil'), ('source_file'))
SELECT posicao, origem, coalesce(c.name, base) AS normalizado
FROM h LEFT JOIN canonical c ON lower(c.name) = lower(h.base)
