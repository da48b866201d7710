WITH kinds AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank' WHEN origin IS NULL THEN 'broken'
                WHEN problem IS NOT NULL THEN 'invalid' ELSE 'valid' END AS kind
    FROM payment_lines LEFT JOIN (FROM checked_rows WHERE origin = 'files') USING (file_name, line_no)
)
SELECT file_name,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'broken') AS broken_lines,
       count(*) FILTER (kind = 'invalid') AS invalid_records,
       count(*) FILTER (kind = 'valid') AS valid_records,
       min(line_no) FILTER (kind IN ('broken', 'invalid')) AS first_bad_line,
       first_bad_line IS NULL AS loaded
FROM kinds
GROUP BY file_name
