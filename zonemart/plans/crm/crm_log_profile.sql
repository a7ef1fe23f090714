-- Rows, records, repeats, NULL versions and late arrivals per CRM log.
SELECT 'crm_account' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_account)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_account
UNION ALL
SELECT 'crm_contact' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_contact)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_contact
UNION ALL
SELECT 'crm_opportunity' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_opportunity)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_opportunity
UNION ALL
SELECT 'crm_quote' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_quote)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_quote
UNION ALL
SELECT 'crm_task' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_task)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_task
UNION ALL
SELECT 'crm_appointment' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_appointment)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_appointment
UNION ALL
SELECT 'crm_user' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_user)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_user
UNION ALL
SELECT 'crm_region' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_region)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_region
UNION ALL
SELECT 'crm_record_type' AS tabela, count(*) AS linhas, count(DISTINCT id) AS ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_record_type)) AS repetidas,
  count(*) FILTER (WHERE lastmodifieddate IS NULL) AS versoes_nulas,
  count(*) FILTER (WHERE try_strptime(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d/%H/%M/%S') > try_strptime(substr(lastmodifieddate, 1, 10) || ' ' || CASE WHEN length(lastmodifieddate) <= 10 THEN '00:00:00' ELSE substr(lastmodifieddate, 12, 8) END, '%Y-%m-%d %H:%M:%S') + INTERVAL 24 HOURS) AS atrasadas
FROM crm_record_type
