-- Distinct audit rows with times cut to the second.
SELECT DISTINCT date_trunc('second', event_time) AS ts, scn, userhost, username, action_name, sql_text, sql_bind
FROM audit_trail
