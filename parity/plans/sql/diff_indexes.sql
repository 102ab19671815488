-- Oracle indexes matched to PostgreSQL indexes named like them plus _IDX, compared as sets.
WITH k AS (SELECT DISTINCT ON (db_side, table_name, constraint_name, position) * FROM db_key_columns),
both_sides AS (
    SELECT upper(table_name) AS t FROM db_columns GROUP BY 1 HAVING count(DISTINCT db_side) = 2
), ix AS (
    SELECT db_side, upper(table_name) AS t, upper(constraint_name) AS name,
           list(upper(column_name) ORDER BY position) AS cols
    FROM k WHERE constraint_type = 'index' AND upper(table_name) IN (SELECT t FROM both_sides)
    GROUP BY db_side, table_name, constraint_name
), j AS (
    SELECT coalesce(o.t, p.t) AS table_name, coalesce(o.name, p.name) AS index_name,
           o.cols AS source_columns, p.cols AS target_columns
    FROM (SELECT * FROM ix WHERE db_side = 'oracle') o
    FULL OUTER JOIN (SELECT * FROM ix WHERE db_side = 'postgres') p ON o.t = p.t AND o.name || '_IDX' = p.name
)
SELECT table_name, index_name,
       CASE WHEN target_columns IS NULL THEN 'missing_in_target'
            WHEN source_columns IS NULL THEN 'missing_in_source'
            ELSE 'column_mismatch' END AS finding,
       source_columns, target_columns
FROM j
WHERE target_columns IS NULL OR source_columns IS NULL
   OR list_sort(list_distinct(source_columns)) <> list_sort(list_distinct(target_columns))
