-- uses: checked_lines
SELECT file_id, line_nbr, folder_name, file_name, reason, line_text
FROM checked_lines
WHERE reason IS NOT NULL
