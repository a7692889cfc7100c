SELECT request_id, stored_customers.*
FROM lookup_requests JOIN stored_customers ON lookup_value = customer_id
WHERE request_kind = 'customer'
