-- Cycle 1 variable-label lines: upper-cased leading name and first quoted label.
WITH l AS (
  SELECT line_no,
         CASE WHEN line LIKE '"%"' AND length(line) >= 2 THEN replace(substr(line, 2, length(line) - 2), '""', '"')
              ELSE line END AS text
  FROM label_lines WHERE file_name = 'var_labels_c1.csv' AND line_no > 1)
SELECT line_no, upper(NULLIF(regexp_extract(text, '^[^ ]+'), '')) AS variable,
       CASE WHEN regexp_matches(text, '"[^"]*"') THEN regexp_extract(text, '"([^"]*)"', 1) END AS generic_label_en
FROM l WHERE text <> ''
