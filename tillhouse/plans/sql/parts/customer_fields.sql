-- The typed customer in the JSON column `payload`; to be joined laterally.
SELECT
    payload ->> 'customer_id' AS customer_id,
    payload ->> 'first_name' AS first_name,
    payload ->> 'last_name' AS last_name,
    payload ->> 'email' AS email,
    payload ->> 'phone' AS phone,
    payload ->> 'address' AS address,
    payload ->> 'city' AS city,
    payload ->> 'state' AS state,
    payload ->> 'country' AS country,
    payload ->> 'zip_code' AS zip_code,
    timezone('UTC', instants[1])::DATE AS date_of_birth,
    payload ->> 'gender' AS gender,
    instants[2] AS created_at,
    instants[3] AS updated_at
FROM
    (SELECT payload ->> ['date_of_birth', 'created_at', 'updated_at'] AS time_texts),
    LATERAL ${instants}
