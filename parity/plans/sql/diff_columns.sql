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
