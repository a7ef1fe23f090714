-- Records whose newest version is shared by two or more distinct rows.
SELECT 'crm_account' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_account WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_contact' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_contact WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_opportunity' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_opportunity WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_quote' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_quote WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_task' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_task WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_appointment' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_appointment WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_user' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_user WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_region' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM crm_region WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
UNION ALL
SELECT 'crm_record_type' AS tabela, id, lastmodifieddate AS versao, count(*) AS linhas
FROM (SELECT DISTINCT * FROM (SELECT trim(id) AS id, * EXCLUDE (id) FROM crm_record_type) WHERE lastmodifieddate IS NOT NULL)
GROUP BY id, lastmodifieddate
QUALIFY lastmodifieddate = max(lastmodifieddate) OVER (PARTITION BY id) AND count(*) >= 2
