SELECT file_name, record_no, fields.*
FROM ${dump_elements}, LATERAL ${customer_fields} AS fields
WHERE record_kind = 'customers' AND customer_id IS NOT NULL
