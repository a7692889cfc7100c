WITH verdicts AS (
    SELECT
        customer_id,
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 14 AS missing_value,
        NOT regexp_full_match(email, '[a-z0-9._+-]+@[a-z0-9._+-]+\.[a-z0-9._+-]+') AS bad_email,
        email <> '' AND count(*) OVER (PARTITION BY email) > 1 AS shared_email,
        NOT regexp_full_match(zip_code, '[0-9]{5}') AS bad_zip,
        country <> 'USA' AS bad_country,
        gender NOT IN ('Male', 'Female', 'Other', 'Prefer not to say') AS bad_gender,
        date_of_birth NOT BETWEEN DATE '1944-01-02' AND DATE '2007-01-01' AS bad_age,
        updated_at < created_at AS updated_before_created
    FROM stored_customers
)
SELECT customer_id, rule_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME rule_name VALUE broken)
WHERE broken
