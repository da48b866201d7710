SELECT file_name, line_no, line_text, coalesce(r.problem, 'broken_line') AS problem
FROM payment_lines LEFT JOIN (FROM checked_rows WHERE origin = 'files') r USING (file_name, line_no)
WHERE r.problem IS NOT NULL OR (origin IS NULL AND NOT regexp_full_match(line_text, '[ \t]*'))
