-- Printable composite key of each stock_dst row.
SELECT jan_code, item_id,
       lower(hex(concat_ws('|', coalesce(regexp_replace(jan_code, '^\s+|\s+$', '', 'g'), '\N'),
                              coalesce(item_id::VARCHAR, '\N')))) AS key_hex
FROM stock_dst
