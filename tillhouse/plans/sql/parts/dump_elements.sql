-- The elements of every dump that is one JSON array, numbered from 1.
SELECT
    file_name,
    record_kind,
    generate_subscripts(elements, 1)::INTEGER AS record_no,
    unnest(elements) AS payload
FROM (SELECT *, try_cast(file_text AS JSON) -> '$[*]' AS elements FROM dump_files)
