-- Copy steps by following references from every table: a way that is as long as there are tables
-- runs through a cycle.
WITH RECURSIVE t AS (SELECT DISTINCT upper(table_name) AS name FROM db_columns WHERE db_side = 'postgres'),
links AS (
    SELECT DISTINCT upper(table_name) AS a, upper(ref_table) AS b FROM db_key_columns
    WHERE db_side = 'postgres' AND constraint_type = 'foreign_key' AND upper(table_name) <> upper(ref_table)
      AND upper(table_name) IN (FROM t) AND upper(ref_table) IN (FROM t)
), ways AS (
    SELECT name AS a, name AS b, 0 AS n FROM t
    UNION
    SELECT ways.a, links.b, n + 1 FROM ways JOIN links ON ways.b = links.a WHERE n < (SELECT count(*) FROM t)
)
SELECT a AS table_name,
       CASE WHEN max(n) < (SELECT count(*) FROM t) THEN max(n) + 1 END::INTEGER AS copy_step,
       coalesce((SELECT list(b ORDER BY b) FROM links WHERE links.a = ways.a), []) AS refers_to
FROM ways GROUP BY a
