-- uses: csv_exports, listed_entries
WITH steps AS (
    SELECT race_id, export_id,
           lag(export_id) OVER (PARTITION BY race_id ORDER BY exported_at, export_id) AS earlier_id
    FROM csv_exports
    QUALIFY earlier_id IS NOT NULL
),
concerned AS (
    SELECT DISTINCT s.*, e.entry_id
    FROM steps s JOIN listed_entries e ON e.race_id = s.race_id AND e.export_id IN (s.export_id, s.earlier_id)
),
compared AS (
    SELECT c.race_id, c.export_id, c.entry_id,
           CASE WHEN a.entry_id IS NULL THEN 'added' WHEN b.entry_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           CASE WHEN a.entry_id = b.entry_id THEN concat_ws(',',
               CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
               CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
               CASE WHEN a.team IS DISTINCT FROM b.team THEN 'verein_team' END,
               CASE WHEN a.licence IS DISTINCT FROM b.licence THEN 'lizenz' END,
               CASE WHEN a.uci_id IS DISTINCT FROM b.uci_id THEN 'uci_id' END,
               CASE WHEN a.rider_class IS DISTINCT FROM b.rider_class THEN 'fahrer_kategorie' END,
               CASE WHEN a.birthday IS DISTINCT FROM b.birthday THEN 'birthday' END,
               CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
               CASE WHEN a.mailing_list IS DISTINCT FROM b.mailing_list THEN 'mailing_list' END,
               CASE WHEN a.approved IS DISTINCT FROM b.approved THEN 'approved' END,
               CASE WHEN a.bib IS DISTINCT FROM b.bib THEN 'startnummer' END,
               CASE WHEN a.transponder IS DISTINCT FROM b.transponder THEN 'transpondernummer' END
           ) END AS fields
    FROM concerned c
    LEFT JOIN listed_entries a ON a.export_id = c.earlier_id AND a.entry_id = c.entry_id
    LEFT JOIN listed_entries b ON b.export_id = c.export_id AND b.entry_id = c.entry_id
)
SELECT * FROM compared WHERE fields IS DISTINCT FROM ''
