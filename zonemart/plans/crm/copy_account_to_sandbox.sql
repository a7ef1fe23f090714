-- The sandbox copy equals the raw account log, repeats kept.
SELECT * FROM crm_account
