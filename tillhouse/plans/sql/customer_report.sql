WITH places AS (
    SELECT 'cities' AS kind, city AS label, count(*) AS figure FROM stored_customers GROUP BY city
    UNION ALL
    SELECT 'states', state, count(*) FROM stored_customers GROUP BY state
)
SELECT
    'top_' || kind AS section,
    label,
    row_number() OVER (PARTITION BY kind ORDER BY figure DESC, label NULLS LAST)::INTEGER
        AS rank_no,
    figure
FROM places
QUALIFY rank_no <= 10
UNION ALL
SELECT 'unique_' || kind, NULL, NULL, count(*) FROM places GROUP BY kind
UNION ALL
SELECT 'gender_distribution', gender, NULL, count(*) FROM stored_customers GROUP BY gender
UNION ALL
SELECT 'total_customers', NULL, NULL, count(*) FROM stored_customers HAVING count(*) > 0
