SELECT DISTINCT
    msg_partition, msg_offset, purchase_id, sale.customer_id,
    product_category, purchase_date, total_amount,
    buyer.customer_id IS NOT NULL AS known_customer,
    city, state, gender
FROM ${purchase_records} AS sale
LEFT JOIN stored_customers AS buyer ON buyer.customer_id = sale.customer_id
WHERE purchase_id IS NOT NULL
