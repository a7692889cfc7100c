SELECT file_name, record_no, fields.*
FROM ${dump_elements}, LATERAL ${purchase_fields} AS fields
WHERE record_kind = 'purchases' AND purchase_id IS NOT NULL
