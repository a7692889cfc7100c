WITH sent AS (
    SELECT *
    FROM ${customer_records}
    WHERE customer_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, msg_time ORDER BY msg_partition DESC, msg_offset DESC
    )
),
changes AS (
    SELECT *, [email, phone, address, city, state, zip_code] AS contact
    FROM (FROM sent UNION ALL BY NAME FROM stored_customers)
    QUALIFY contact IS DISTINCT FROM
        lag(contact) OVER (PARTITION BY customer_id ORDER BY msg_time NULLS FIRST)
)
SELECT
    customer_id,
    (row_number() OVER timeline)::INTEGER AS version_no,
    msg_time AS valid_from,
    lead(msg_time) OVER timeline AS valid_to,
    email, phone, address, city, state, zip_code
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY msg_time NULLS FIRST)
