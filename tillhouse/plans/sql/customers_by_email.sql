SELECT request_id, stored_customers.*
FROM lookup_requests JOIN stored_customers ON lookup_value = email
WHERE request_kind = 'email'
