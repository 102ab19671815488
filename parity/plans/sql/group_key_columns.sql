-- One ordered, upper-cased column list per constraint.
WITH k AS (SELECT DISTINCT ON (db_side, table_name, constraint_name, position) * FROM db_key_columns)
SELECT db_side, table_name, constraint_type, constraint_name,
       list(upper(column_name) ORDER BY position) AS columns,
       CASE WHEN constraint_type = 'foreign_key' THEN max(ref_table) END AS ref_table,
       CASE WHEN constraint_type = 'foreign_key' THEN list(upper(ref_column) ORDER BY position) END AS ref_columns
FROM k GROUP BY db_side, table_name, constraint_type, constraint_name
