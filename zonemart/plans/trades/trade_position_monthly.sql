-- Energy bought and sold per supply month and submarket, from each delivery's latest report.
WITH latest AS (
  SELECT strftime(data_do_fornecimento, '%Y-%m') AS mes, submercado, tipo_de_operacao AS tipo,
    volume_ajustado_mwh AS volume, preco_ajustado AS preco
  FROM trade_report
  QUALIFY row_number() OVER (
    PARTITION BY negocio, strftime(data_do_fornecimento, '%Y-%m')
    ORDER BY source_file DESC NULLS LAST, submercado DESC NULLS LAST, tipo_de_operacao DESC NULLS LAST,
      CAST(volume_ajustado_mwh AS VARCHAR) DESC NULLS LAST, CAST(preco_ajustado AS VARCHAR) DESC NULLS LAST) = 1
), sums AS (
  SELECT mes, submercado,
    coalesce(sum(volume) FILTER (tipo = 'Compra'), 0) AS comprado_mwh,
    coalesce(sum(volume) FILTER (tipo = 'Venda'), 0) AS vendido_mwh,
    sum(volume * preco) FILTER (tipo = 'Compra')
      / nullif(sum(volume) FILTER (tipo = 'Compra' AND preco IS NOT NULL), 0) AS preco_compra,
    sum(volume * preco) FILTER (tipo = 'Venda')
      / nullif(sum(volume) FILTER (tipo = 'Venda' AND preco IS NOT NULL), 0) AS preco_venda,
    count(*) AS entregas
  FROM latest GROUP BY ALL
)
SELECT mes, submercado, comprado_mwh, vendido_mwh, comprado_mwh - vendido_mwh AS saldo_mwh,
  preco_compra, preco_venda, entregas
FROM sums
