-- Cycle 1 value-label sets: 'code text' pairs joined in line order.
WITH l AS (
  SELECT line_no,
         CASE WHEN line LIKE '"%"' AND length(line) >= 2 THEN replace(substr(line, 2, length(line) - 2), '""', '"')
              ELSE line END AS text
  FROM label_lines WHERE file_name = 'value_labels_c1.csv'),
p AS (
  SELECT line_no, regexp_extract(text, 'label define (\S+)', 1) AS variable,
         coalesce(NULLIF(regexp_extract(text, ' ([0-9]+)', 1), ''), 'NA') || ' ' ||
         coalesce(CASE WHEN regexp_matches(text, '"[^"]*"') THEN regexp_extract(text, '"([^"]*)"', 1) END, 'NA') AS pair
  FROM l WHERE text <> '' AND regexp_matches(text, 'label define \S'))
SELECT variable, string_agg(pair, ', ' ORDER BY line_no) AS responses_en, CAST(count(*) AS INTEGER) AS n_pairs
FROM p GROUP BY variable
