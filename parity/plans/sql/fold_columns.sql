-- stock_src with upper-case column names.
SELECT jan_code AS JAN_CODE, item_id AS ITEM_ID, item_name AS ITEM_NAME, name_raw AS NAME_RAW, updated_at AS UPDATED_AT FROM stock_src
