-- Expected PostgreSQL type of each Oracle column.
SELECT DISTINCT table_name, column_name, data_type AS oracle_type,
    CASE
        WHEN upper(data_type) IN ('BLOB', 'RAW') THEN 'bytea'
        WHEN upper(data_type) = 'CHAR' THEN 'character'
        WHEN upper(data_type) = 'CLOB' THEN 'text'
        WHEN upper(data_type) = 'VARCHAR2' THEN 'character varying'
        WHEN upper(data_type) IN ('DATE', 'TIMESTAMP(6)') THEN 'timestamp without time zone'
        WHEN upper(data_type) = 'TIMESTAMP(6) WITH TIME ZONE' THEN 'timestamp with time zone'
        WHEN upper(data_type) = 'NUMBER' THEN
            CASE WHEN data_scale > 0 OR data_precision IS NULL THEN 'numeric'
                 WHEN data_precision <= 4 THEN 'smallint'
                 WHEN data_precision <= 9 THEN 'integer'
                 WHEN data_precision <= 18 THEN 'bigint'
                 ELSE 'numeric' END
        ELSE 'text'
    END AS expected_type
FROM db_columns WHERE db_side = 'oracle'
