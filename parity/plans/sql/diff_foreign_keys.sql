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
