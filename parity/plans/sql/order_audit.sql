-- Audited DML on SHOP numbered in SCN order.
SELECT row_number() OVER (ORDER BY scn, event_time, userhost NULLS FIRST, username NULLS FIRST,
                                   action_name NULLS FIRST, sql_text NULLS FIRST, sql_bind NULLS FIRST) AS seq,
       scn, event_time, sql_text
FROM audit_trail
WHERE action_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE') AND owner IN ('SHOP')
  AND NOT contains(lower(coalesce(sql_text, '')), 'v$') AND NOT contains(lower(coalesce(sql_text, '')), 'dba_')
