-- Consecutive sale ids for all purchase requests.
SELECT request_id,
       (SELECT coalesce(max(sale_id), 0) FROM sale) + row_number() OVER (ORDER BY ts, request_id)
           AS sale_id
FROM (SELECT DISTINCT ts, request_id FROM request_log WHERE request_type = 'purchase')
