SELECT
    count(*) AS total_customers,
    count(DISTINCT [city]) AS unique_cities,
    count(DISTINCT [state]) AS unique_states
FROM stored_customers
