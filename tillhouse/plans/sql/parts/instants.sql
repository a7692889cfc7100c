-- The list `time_texts` as instants, null where a text is no time; to be joined laterally.
SELECT [
    CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
        THEN timezone('UTC', try_cast(t AS TIMESTAMP))
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(t AS TIMESTAMPTZ)
    END
    FOR t IN time_texts
] AS instants
