-- Billing lines whose ';'-split field count is not 73.
WITH decoded AS (
  SELECT archive, member, line_no, line, coalesce(list_aggr(list_transform(range(octet_length(line)), lambda i: chr(CAST((instr('0123456789ABCDEF', substr(h, 2*i+1, 1)) - 1) * 16 + instr('0123456789ABCDEF', substr(h, 2*i+2, 1)) - 1 AS INTEGER))), 'string_agg', ''), '') AS texto
  FROM (SELECT *, hex(line) AS h FROM billing_file_lines)
)
SELECT archive, member, line_no, CAST(len(string_split(texto, ';')) AS INTEGER) AS campos
FROM decoded
WHERE len(string_split(texto, ';')) <> 73
