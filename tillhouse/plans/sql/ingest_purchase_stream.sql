SELECT
    table_name,
    CASE
        WHEN table_name = 'purchases_by_date'
        THEN strftime(timezone('UTC', purchase_date), '%Y-%m-%d')
    END AS date_bucket,
    * EXCLUDE (table_name) REPLACE (
        CASE WHEN table_name = 'purchases' THEN discount_amount END AS discount_amount,
        CASE WHEN table_name = 'purchases' THEN tax_amount END AS tax_amount,
        CASE WHEN table_name = 'purchases' THEN created_at END AS created_at
    )
FROM ${purchase_tables}
