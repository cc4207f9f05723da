-- Sales outside the hours of stores whose hours can be read.
SELECT DISTINCT sale_id, store_id, sale_datetime, total_amount, opening_time, closing_time
FROM (SELECT *, strftime(sale_datetime, '%H:%M') AS clock FROM sale)
JOIN chain_store USING (store_id)
WHERE regexp_full_match(opening_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
  AND regexp_full_match(closing_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
  AND CASE WHEN opening_time < closing_time THEN clock NOT BETWEEN opening_time AND closing_time
           ELSE clock > closing_time AND clock < opening_time END
