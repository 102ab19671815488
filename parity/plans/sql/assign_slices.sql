-- Rank of each stock_src row by jan_code and its slice of ceil(N/4) rows.
WITH r AS (SELECT jan_code, row_number() OVER (ORDER BY jan_code) AS row_no FROM stock_src),
     s AS (SELECT ceil(count(*) / 4.0) AS size FROM stock_src)
SELECT jan_code, row_no, ceil(row_no / size)::INTEGER AS slice_no FROM r, s
