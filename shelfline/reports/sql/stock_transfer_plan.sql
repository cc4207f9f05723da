-- Transfers as the overlaps of cumulated needs and cumulated surpluses.
WITH shelf AS (
    SELECT province, product_id, store_id,
           if(stock_quantity <= reorder_level, reorder_quantity, 0) AS need,
           greatest(stock_quantity - reorder_level - reorder_quantity, 0) AS spare,
           sum(need) OVER pool AS needed, sum(spare) OVER pool AS spared
    FROM inventory JOIN chain_store USING (store_id)
    WHERE stock_quantity >= 0 AND reorder_level >= 0 AND reorder_quantity > 0
    WINDOW pool AS (PARTITION BY province, product_id ORDER BY store_id)
)
SELECT province, product_id, giver.store_id AS from_store_id, taker.store_id AS to_store_id,
       (least(giver.spared, taker.needed)
            - greatest(giver.spared - giver.spare, taker.needed - taker.need))::BIGINT AS quantity
FROM shelf AS giver JOIN shelf AS taker USING (province, product_id)
WHERE giver.spare > 0 AND taker.need > 0 AND quantity > 0
