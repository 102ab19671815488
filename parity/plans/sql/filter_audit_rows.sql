-- Audited DML on owner SHOP without system-view queries.
SELECT * FROM audit_trail
WHERE action_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE') AND owner IN ('SHOP')
  AND NOT contains(lower(coalesce(sql_text, '')), 'v$') AND NOT contains(lower(coalesce(sql_text, '')), 'dba_')
