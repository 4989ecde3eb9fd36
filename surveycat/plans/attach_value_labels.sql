-- Cycle 1 variable labels with their value-label set by exact name.
WITH vl AS (
  SELECT line_no,
         CASE WHEN line LIKE '"%"' AND length(line) >= 2 THEN replace(substr(line, 2, length(line) - 2), '""', '"')
              ELSE line END AS text
  FROM label_lines WHERE file_name = 'var_labels_c1.csv' AND line_no > 1),
v AS (
  SELECT line_no, upper(NULLIF(regexp_extract(text, '^[^ ]+'), '')) AS variable,
         CASE WHEN regexp_matches(text, '"[^"]*"') THEN regexp_extract(text, '"([^"]*)"', 1) END AS generic_label_en
  FROM vl WHERE text <> ''),
sl AS (
  SELECT line_no,
         CASE WHEN line LIKE '"%"' AND length(line) >= 2 THEN replace(substr(line, 2, length(line) - 2), '""', '"')
              ELSE line END AS text
  FROM label_lines WHERE file_name = 'value_labels_c1.csv'),
p AS (
  SELECT line_no, regexp_extract(text, 'label define (\S+)', 1) AS variable,
         coalesce(NULLIF(regexp_extract(text, ' ([0-9]+)', 1), ''), 'NA') || ' ' ||
         coalesce(CASE WHEN regexp_matches(text, '"[^"]*"') THEN regexp_extract(text, '"([^"]*)"', 1) END, 'NA') AS pair
  FROM sl WHERE text <> '' AND regexp_matches(text, 'label define \S')),
s AS (SELECT variable, string_agg(pair, ', ' ORDER BY line_no) AS responses_en FROM p GROUP BY variable)
SELECT v.line_no, v.variable, v.generic_label_en, s.responses_en, 'Cycle 1' AS cycle
FROM v LEFT JOIN s ON v.variable = s.variable
