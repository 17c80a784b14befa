WITH named AS (
    SELECT *, suffix(file_name, '.json') AS is_history, string_split(file_name, '_') AS parts,
           CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document
    FROM history_files
)
SELECT file_name, modified_at, file_text, is_history,
       CASE WHEN is_history AND len(parts) > 3 THEN parts[1] END AS personID,
       CASE WHEN is_history AND json_type(document) = 'ARRAY' AND len(list_filter(
                json_extract(document, '$[*]'),
                lambda play: json_type(play) != 'OBJECT'
                    OR json_type(play, '$.msPlayed') NOT IN ('BIGINT', 'UBIGINT', 'NULL'))) = 0
            THEN json_extract(document, '$[*]') END AS elements,
       is_history AND elements IS NULL AS malformed
FROM named
