WITH sales AS (SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00Z' AS last_updated FROM stored_purchases)
SELECT * FROM ${summary_of_sales}
