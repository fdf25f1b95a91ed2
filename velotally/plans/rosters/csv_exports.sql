-- The CSV exports whose first line names the 13 fields.
SELECT *
FROM roster_files
WHERE file_format = 'csv'
  AND replace(trim(split_part(content, chr(10), 1), chr(13) || chr(65279)), '"', '')
      = 'first_name,last_name,verein_team,lizenz,uci_id,fahrer_kategorie,birthday,email,'
        || 'mailing_list,approved,startnummer,transpondernummer,id'
