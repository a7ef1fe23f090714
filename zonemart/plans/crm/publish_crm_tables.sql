-- The published account log with its creation date.
SELECT *, try_strptime(substr(createddate, 1, 10), '%Y-%m-%d')::DATE AS data_criacao FROM crm_account
