-- Primary key lists compared in order for tables that both column catalogs know.
WITH k AS (SELECT DISTINCT ON (db_side, table_name, constraint_name, position) * FROM db_key_columns),
both_sides AS (
    SELECT upper(table_name) AS t FROM db_columns GROUP BY 1 HAVING count(DISTINCT db_side) = 2
), pk AS (
    SELECT db_side, upper(table_name) AS t, list(upper(column_name) ORDER BY position) AS cols
    FROM k WHERE constraint_type = 'primary_key' GROUP BY db_side, table_name, constraint_name
), j AS (
    SELECT coalesce(o.t, p.t) AS table_name, o.cols AS source_columns, p.cols AS target_columns
    FROM (SELECT * FROM pk WHERE db_side = 'oracle') o
    FULL OUTER JOIN (SELECT * FROM pk WHERE db_side = 'postgres') p ON o.t = p.t
), f AS (
    SELECT *, list_filter(range(1, len(coalesce(source_columns, [])) + 1),
                          lambda i: source_columns[i] IS DISTINCT FROM target_columns[i]) AS differ
    FROM j WHERE table_name IN (SELECT t FROM both_sides)
)
SELECT table_name,
       CASE WHEN target_columns IS NULL THEN 'missing_in_target'
            WHEN source_columns IS NULL THEN 'missing_in_source'
            WHEN len(source_columns) <> len(target_columns) THEN 'length_mismatch'
            ELSE 'position_mismatch' END AS finding,
       CASE WHEN target_columns IS NOT NULL AND source_columns IS NOT NULL
             AND len(source_columns) = len(target_columns) THEN differ[1]::INTEGER END AS position,
       source_columns, target_columns
FROM f
WHERE target_columns IS NULL OR source_columns IS NULL OR len(source_columns) <> len(target_columns) OR len(differ) > 0
