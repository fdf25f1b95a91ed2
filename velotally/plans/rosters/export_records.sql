-- uses: csv_exports, json_exports
WITH csv_lines AS (
    SELECT export_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT export_id, regexp_extract_all(content || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS lines
        FROM csv_exports
    )
),
texts AS (
    SELECT export_id, record_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM csv_lines
    WHERE record_no > 0
    UNION ALL
    SELECT export_id, record_no,
           json_extract_string(rider, [
               'first_name', 'last_name', 'verein_team', 'lizenz', 'uci_id', 'fahrer_kategorie',
               'birthday', 'email', 'mailing_list', 'approved', 'startnummer',
               'transpondernummer', 'id'])
    FROM (
        SELECT export_id, unnest(objects) AS rider, generate_subscripts(objects, 1) AS record_no
        FROM (SELECT export_id, json_extract(payload, '$[*]') AS objects FROM json_exports)
    )
),
typed AS (
    SELECT export_id, record_no, [nullif(field, '') FOR field IN fields] AS f,
           [CASE WHEN regexp_full_match(field, '[0-9]{1,18}') THEN field::BIGINT END
            FOR field IN fields[11:13]] AS n
    FROM texts
    WHERE len(fields) = 13
)
SELECT race_id, export_id, file_format, exported_at, record_no::INT AS record_no,
       f[1] AS first_name, f[2] AS last_name, f[3] AS team, f[4] AS licence, f[5] AS uci_id,
       f[6] AS rider_class, f[7] AS birthday, f[8] AS email, f[9] AS mailing_list,
       f[10] AS approved, n[1] AS bib, n[2] AS transponder, n[3] AS entry_id
FROM typed JOIN roster_files USING (export_id)
