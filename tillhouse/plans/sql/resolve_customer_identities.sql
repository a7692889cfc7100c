WITH RECURSIVE tokens AS (
    SELECT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS token
    FROM stored_customers
    WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS token
    FROM stored_customers
    WHERE length(token) >= 7
),
personal AS (SELECT * FROM tokens QUALIFY count(*) OVER (PARTITION BY token) <= 10),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM stored_customers
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN personal AS own ON own.customer_id = reached.other_id
    JOIN personal AS theirs USING (token)
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS accounts FROM reached GROUP BY ALL
