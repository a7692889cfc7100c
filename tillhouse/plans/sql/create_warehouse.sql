SELECT *
FROM (
    VALUES
        ('customers', 'customer_id', NULL, 14, (SELECT count(*) FROM stored_customers)),
        ('purchases', 'customer_id', 'purchase_id DESC', 13,
            (SELECT count(*) FROM stored_purchases)),
        ('purchases_by_date', 'date_bucket', 'purchase_time DESC, purchase_id ASC', 11, 0),
        ('purchases_by_category', 'product_category', 'purchase_date DESC, purchase_id ASC', 10, 0),
        ('customer_summary', 'customer_id', NULL, 9, 0),
        ('streaming_events', 'event_type', 'event_timestamp DESC, event_id ASC', 7,
            (SELECT count(*) FROM stored_events))
) AS described (table_name, partition_key, clustering_order, column_count, row_count)
