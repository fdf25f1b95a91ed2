-- The JSON exports that are one array of objects.
SELECT *
FROM (
    SELECT *, CASE WHEN json_valid(content) THEN content ELSE 'null' END::JSON AS payload
    FROM roster_files
    WHERE file_format = 'json'
)
WHERE json_type(payload) = 'ARRAY'
  AND len([kind FOR kind IN json_type(payload, '$[*]') IF kind <> 'OBJECT']) = 0
