-- Orders whose stored status is still open.
SELECT supplier_name, po_id, store_name, order_datetime, status
FROM purchase_order JOIN wholesaler USING (supplier_id) JOIN chain_store USING (store_id)
WHERE status IN ('ORDERED', 'PARTIAL')
