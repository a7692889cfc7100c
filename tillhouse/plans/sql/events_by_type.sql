SELECT row_number() OVER (ORDER BY event_timestamp DESC, event_id) AS row_no, *
FROM stored_events
WHERE event_type = 'purchase_made'
    AND event_timestamp >= TIMESTAMPTZ '2024-11-15 00:00:00Z'
    AND event_timestamp < TIMESTAMPTZ '2024-12-15 00:00:00Z'
