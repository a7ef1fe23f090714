-- Load of every installation over its latest twelve billed months.
WITH decoded AS (
  SELECT archive, line_no, line, coalesce(list_aggr(list_transform(range(octet_length(line)), lambda i: chr(CAST((instr('0123456789ABCDEF', substr(h, 2*i+1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(h, 2*i+2, 1)) - 1 AS INTEGER))), 'string_agg', ''), '') AS texto
  FROM (SELECT *, hex(line) AS h FROM billing_file_lines)
), invoices AS (
  SELECT archive, line_no, nullif(parts[6], '') AS INSTALACAO_C, nullif(parts[7], '') AS MES_COMPETENCIA_F, nullif(parts[8], '') AS DISTRIBUIDORA, nullif(parts[21], '') AS CONSUMO_P, nullif(parts[22], '') AS CONSUMO_FP, nullif(parts[13], '') AS DEMANDA_REGISTRADA_P, nullif(parts[14], '') AS DEMANDA_REGISTRADA_FP
  FROM (SELECT archive, line_no, string_split(texto, ';') AS parts FROM decoded WHERE line_no > 1 AND octet_length(line) > 0)
  WHERE nullif(parts[6], '') IS NOT NULL AND nullif(parts[7], '') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY parts[6], parts[7] ORDER BY archive DESC, line_no DESC) = 1
), months AS (
  SELECT *, TRY_CAST(CONSUMO_P AS DOUBLE) AS p, TRY_CAST(CONSUMO_FP AS DOUBLE) AS fp,
    TRY_CAST(DEMANDA_REGISTRADA_P AS DOUBLE) AS dp, TRY_CAST(DEMANDA_REGISTRADA_FP AS DOUBLE) AS dfp,
    strptime(MES_COMPETENCIA_F, '%Y%m') AS m
  FROM invoices WHERE regexp_full_match(MES_COMPETENCIA_F, '(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])')
), recent AS (
  SELECT * FROM months QUALIFY m > max(m) OVER (PARTITION BY INSTALACAO_C) - INTERVAL 12 MONTH
)
SELECT INSTALACAO_C, max(MES_COMPETENCIA_F) AS ultimo_mes, arg_max_null(DISTRIBUIDORA, m) AS distribuidora,
  CAST(count(*) AS INTEGER) AS meses, sum(p) AS consumo_ponta_kwh, sum(fp) AS consumo_fora_ponta_kwh,
  greatest(max(dp), max(dfp)) AS demanda_maxima_kw,
  sum(p + fp) / 1000 / sum(CASE WHEN p IS NOT NULL AND fp IS NOT NULL THEN day(last_day(m)) * 24 END) AS volume_mwm
FROM recent GROUP BY INSTALACAO_C
