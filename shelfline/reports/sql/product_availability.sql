-- Price and stock of every product in every known store.
SELECT product_id, store_id, store_name, selling_price, stock_quantity
FROM inventory JOIN chain_store USING (store_id)
