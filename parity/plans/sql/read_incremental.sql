-- Every distinct audited DML row of owner SHOP, times cut to the second.
SELECT DISTINCT date_trunc('second', event_time) AS ts, scn, userhost, username, action_name, sql_text, sql_bind
FROM (
SELECT * FROM audit_trail
WHERE action_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE') AND owner IN ('SHOP')
  AND NOT contains(lower(coalesce(sql_text, '')), 'v$') AND NOT contains(lower(coalesce(sql_text, '')), 'dba_')
)
