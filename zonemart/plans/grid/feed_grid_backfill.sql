-- Every landed bulletin row unchanged, tagged with its drop date.
SELECT * EXCLUDE (source_file),
  try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::DATE AS data
FROM grid_balance
