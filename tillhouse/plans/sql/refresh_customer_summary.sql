WITH sales AS (
    SELECT
        *,
        CASE outcome
            WHEN 'kept' THEN TIMESTAMPTZ '2025-01-01 00:00:00Z'
            ELSE TIMESTAMPTZ '2025-01-15 00:00:00Z'
        END AS last_updated
    FROM ${merged_purchases}
)
SELECT * FROM ${summary_of_sales}
