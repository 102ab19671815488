-- All schema findings of both catalogs in one shape, built from the per-kind findings.
WITH sides AS (
    SELECT upper(table_name) AS t, bool_or(db_side = 'oracle') AS in_o, bool_or(db_side = 'postgres') AS in_p
    FROM db_columns GROUP BY 1
)
SELECT t AS table_name, 'table' AS kind, NULL AS object_name,
       CASE WHEN in_o THEN 'missing_in_target' ELSE 'missing_in_source' END AS finding,
       NULL AS source_value, NULL AS target_value
FROM sides WHERE NOT (in_o AND in_p)
UNION ALL
SELECT table_name, 'column', column_name, finding, source_value, target_value FROM (
-- Column drift of tables on both sides: one-sided columns, type and character length mismatches.
WITH c AS (SELECT DISTINCT ON (db_side, table_name, column_name) * FROM db_columns),
both_sides AS (SELECT upper(table_name) AS t FROM c GROUP BY 1 HAVING count(DISTINCT db_side) = 2),
o AS (
    SELECT upper(table_name) AS t, upper(column_name) AS col, data_type, data_length,
        CASE
            WHEN upper(data_type) IN ('BLOB', 'RAW') THEN 'bytea'
            WHEN upper(data_type) = 'CHAR' THEN 'character'
            WHEN upper(data_type) = 'CLOB' THEN 'text'
            WHEN upper(data_type) = 'VARCHAR2' THEN 'character varying'
            WHEN upper(data_type) IN ('DATE', 'TIMESTAMP(6)') THEN 'timestamp without time zone'
            WHEN upper(data_type) = 'TIMESTAMP(6) WITH TIME ZONE' THEN 'timestamp with time zone'
            WHEN upper(data_type) = 'NUMBER' THEN
                CASE WHEN data_scale > 0 OR data_precision IS NULL THEN 'numeric'
                     WHEN data_precision <= 4 THEN 'smallint' WHEN data_precision <= 9 THEN 'integer'
                     WHEN data_precision <= 18 THEN 'bigint' ELSE 'numeric' END
            ELSE 'text' END AS expected
    FROM c WHERE db_side = 'oracle'
), p AS (
    SELECT upper(table_name) AS t, upper(column_name) AS col, data_type, data_length FROM c WHERE db_side = 'postgres'
), j AS (
    SELECT coalesce(o.t, p.t) AS table_name, coalesce(o.col, p.col) AS column_name,
           o.data_type AS o_type, o.data_length AS o_len, o.expected, p.data_type AS p_type, p.data_length AS p_len
    FROM o FULL OUTER JOIN p ON o.t = p.t AND o.col = p.col
), f AS (
    SELECT *, CASE
        WHEN p_type IS NULL THEN 'missing_in_target'
        WHEN o_type IS NULL THEN 'missing_in_source'
        WHEN p_type <> expected THEN 'type_mismatch'
        WHEN upper(o_type) IN ('VARCHAR2', 'CHAR') AND lower(p_type) IN ('character varying', 'character')
             AND o_len IS DISTINCT FROM p_len THEN 'length_mismatch' END AS finding
    FROM j WHERE table_name IN (SELECT t FROM both_sides)
)
SELECT table_name, column_name, finding,
       CASE finding WHEN 'type_mismatch' THEN expected WHEN 'length_mismatch' THEN o_len::VARCHAR END AS source_value,
       CASE finding WHEN 'type_mismatch' THEN p_type WHEN 'length_mismatch' THEN p_len::VARCHAR END AS target_value
FROM f WHERE finding IS NOT NULL
)
UNION ALL
SELECT table_name, 'not_null', column_name, finding, source_nullable::VARCHAR, target_nullable::VARCHAR FROM (
-- Columns on both sides whose nullable flags differ.
WITH c AS (SELECT DISTINCT db_side, upper(table_name) AS t, upper(column_name) AS c, nullable FROM db_columns)
SELECT o.t AS table_name, o.c AS column_name, o.nullable AS source_nullable, p.nullable AS target_nullable,
       'not_null_mismatch' AS finding
FROM c o JOIN c p ON o.t = p.t AND o.c = p.c
WHERE o.db_side = 'oracle' AND p.db_side = 'postgres' AND o.nullable IS DISTINCT FROM p.nullable
)
UNION ALL
SELECT table_name, 'index', index_name, finding, array_to_string(source_columns, ','), array_to_string(target_columns, ',') FROM (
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
) WHERE table_name IN (SELECT upper(table_name) FROM db_columns GROUP BY 1 HAVING count(DISTINCT db_side) = 2)
UNION ALL
SELECT table_name, 'foreign_key', constraint_name, finding, source_value, target_value FROM (
-- Foreign keys on one side only, or with other columns, referenced table or referenced columns.
WITH k AS (SELECT DISTINCT ON (db_side, table_name, constraint_name, position) * FROM db_key_columns),
both_sides AS (SELECT upper(table_name) AS t FROM k GROUP BY 1 HAVING count(DISTINCT db_side) = 2),
fk AS (
    SELECT db_side, upper(table_name) AS t, upper(constraint_name) AS name,
           list(upper(column_name) ORDER BY position) AS cols, upper(max(ref_table)) AS ref_table,
           list(upper(ref_column) ORDER BY position) AS ref_cols
    FROM k WHERE constraint_type = 'foreign_key' AND upper(table_name) IN (SELECT t FROM both_sides)
    GROUP BY db_side, table_name, constraint_name
), j AS (
    SELECT coalesce(o.t, p.t) AS table_name, coalesce(o.name, p.name) AS constraint_name,
           o.cols AS oc, p.cols AS pc, o.ref_table AS ort, p.ref_table AS prt, o.ref_cols AS orc, p.ref_cols AS prc,
           o.t IS NOT NULL AS in_o, p.t IS NOT NULL AS in_p
    FROM (SELECT * FROM fk WHERE db_side = 'oracle') o
    FULL OUTER JOIN (SELECT * FROM fk WHERE db_side = 'postgres') p ON o.t = p.t AND o.name = p.name
)
SELECT table_name, constraint_name, 'missing_in_target' AS finding, NULL AS source_value, NULL AS target_value FROM j WHERE NOT in_p
UNION ALL
SELECT table_name, constraint_name, 'missing_in_source', NULL, NULL FROM j WHERE NOT in_o
UNION ALL
SELECT table_name, constraint_name, 'columns_mismatch', array_to_string(oc, ','), array_to_string(pc, ',')
FROM j WHERE in_o AND in_p AND list_sort(list_distinct(oc)) <> list_sort(list_distinct(pc))
UNION ALL
SELECT table_name, constraint_name, 'ref_table_mismatch', ort, prt FROM j WHERE in_o AND in_p AND ort IS DISTINCT FROM prt
UNION ALL
SELECT table_name, constraint_name, 'ref_columns_mismatch', array_to_string(orc, ','), array_to_string(prc, ',')
FROM j WHERE in_o AND in_p AND orc IS DISTINCT FROM prc
) WHERE table_name IN (SELECT upper(table_name) FROM db_columns GROUP BY 1 HAVING count(DISTINCT db_side) = 2)
UNION ALL
SELECT table_name, 'primary_key', NULL, finding, array_to_string(source_columns, ','), array_to_string(target_columns, ',') FROM (
-- Primary key lists compared in order for tables with keys on both sides.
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
) WHERE table_name IN (SELECT upper(table_name) FROM db_columns GROUP BY 1 HAVING count(DISTINCT db_side) = 2)
