-- Columns on both sides whose nullable flags differ.
WITH c AS (SELECT DISTINCT db_side, upper(table_name) AS t, upper(column_name) AS c, nullable FROM db_columns)
SELECT o.t AS table_name, o.c AS column_name, o.nullable AS source_nullable, p.nullable AS target_nullable,
       'not_null_mismatch' AS finding
FROM c o JOIN c p ON o.t = p.t AND o.c = p.c
WHERE o.db_side = 'oracle' AND p.db_side = 'postgres' AND o.nullable IS DISTINCT FROM p.nullable
