-- Slices of ceil(N/10) stock_src rows in jan_code order, with their key bounds.
WITH r AS (SELECT jan_code, row_number() OVER (ORDER BY jan_code) AS row_no FROM stock_src),
     s AS (SELECT ceil(count(*) / 10.0) AS size FROM stock_src)
SELECT ceil(row_no / size)::INTEGER AS slice_no, min(jan_code) AS first_key, max(jan_code) AS last_key,
       count(*) AS rows
FROM r, s GROUP BY 1
