-- Each deal's row in the most recent report.
SELECT negocio AS "Negocio", source_file AS report_file, entrega AS "Entrega", tipo_de_operacao AS "Tipo_de_operacao",
  submercado AS "Submercado", volume_ajustado_mwm AS "Volume_ajustado_MWm", preco_ajustado AS "Preco_ajustado",
  valor_nf AS "Valor_NF", inicio_do_fornecimento AS "Inicio_do_fornecimento", fim_do_fornecimento AS "Fim_do_fornecimento"
FROM trade_report
QUALIFY row_number() OVER (PARTITION BY negocio ORDER BY source_file DESC NULLS LAST, entrega DESC NULLS LAST, unidade_de_negocio DESC NULLS LAST, tipo_de_operacao DESC NULLS LAST, natureza_de_operacao DESC NULLS LAST, empresa_responsavel DESC NULLS LAST, negociante DESC NULLS LAST, operador DESC NULLS LAST, origem_da_operacao DESC NULLS LAST, possui_ajuste_de_volume DESC NULLS LAST, submercado DESC NULLS LAST, possui_ajuste_de_submercado DESC NULLS LAST, fonte_de_energia DESC NULLS LAST, classificacao DESC NULLS LAST, tipo_de_modulacao DESC NULLS LAST, flexibilidade_mensal DESC NULLS LAST, volume_diferenciado_por_periodo DESC NULLS LAST, condicao_de_pagamento DESC NULLS LAST, observacao_financeiro DESC NULLS LAST, preco_diferenciado_por_periodo DESC NULLS LAST, possui_ajuste_de_preco DESC NULLS LAST, flexibilidade_de_preco DESC NULLS LAST, tipo_de_spread DESC NULLS LAST, indice DESC NULLS LAST, indice_de_reajuste DESC NULLS LAST, observacoes DESC NULLS LAST, cnpj_da_parte DESC NULLS LAST, cnpj_da_contraparte DESC NULLS LAST, parte_codigo_perfil DESC NULLS LAST, contraparte_codigo_perfil DESC NULLS LAST, data_de_criacao DESC NULLS LAST, data_do_fornecimento DESC NULLS LAST, inicio_do_fornecimento DESC NULLS LAST, fim_do_fornecimento DESC NULLS LAST, data_base DESC NULLS LAST, data_do_1o_reajuste DESC NULLS LAST, contrato_ccee DESC NULLS LAST, volume_previsto_mwm DESC NULLS LAST, volume_previsto_mwh DESC NULLS LAST, volume_ajustado_mwm DESC NULLS LAST, volume_ajustado_mwh DESC NULLS LAST, retusd DESC NULLS LAST, flexibilidade_superior DESC NULLS LAST, flexibilidade_inferior DESC NULLS LAST, preco_previsto DESC NULLS LAST, preco_ajustado DESC NULLS LAST, spread DESC NULLS LAST, piso_da_flexibilidade_de_preco DESC NULLS LAST, teto_da_flexibilidade_de_preco DESC NULLS LAST, valor_nf DESC NULLS LAST, pld DESC NULLS LAST, agio DESC NULLS LAST, codigo_integracao DESC NULLS LAST, parte_perfil DESC NULLS LAST, contraparte_perfil DESC NULLS LAST) = 1
