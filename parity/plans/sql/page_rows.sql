-- Rows 201-300 of stock_dst in key order.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY jan_code NULLS FIRST, item_id NULLS FIRST, updated_at NULLS FIRST,
                                       qty NULLS FIRST, price NULLS FIRST) AS row_no,
           jan_code, item_id, qty, price
    FROM stock_dst
) WHERE row_no BETWEEN 201 AND 300
