-- Second and later occurrences of each label name.
WITH c1 AS (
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
),
c2 AS (
WITH b AS (SELECT variable, min(ord) AS o FROM cycle2_labels
           WHERE variable IN ('PVLIT1', 'PVAPS10', 'A2_N02', 'WRITWORKC2_WLE_CA') GROUP BY variable),
seg AS (
  SELECT 1 AS seg, s.o AS so, e.o AS eo FROM b s JOIN b e ON s.variable = 'PVLIT1' AND e.variable = 'PVAPS10'
  UNION ALL
  SELECT 2, s.o, e.o FROM b s JOIN b e ON s.variable = 'A2_N02' AND e.variable = 'WRITWORKC2_WLE_CA'),
r AS (
  SELECT 0 AS seg, ord, row_number() OVER (ORDER BY ord) AS k, variable, label, value_labels
  FROM cycle2_labels WHERE variable = 'CNTRYID'
  UNION ALL
  SELECT seg.seg, l.ord,
         row_number() OVER (PARTITION BY seg.seg ORDER BY CASE WHEN seg.so <= seg.eo THEN l.ord ELSE -l.ord END),
         l.variable, l.label, l.value_labels
  FROM cycle2_labels l JOIN seg ON l.ord BETWEEN least(seg.so, seg.eo) AND greatest(seg.so, seg.eo)),
n AS (SELECT seg, count(*) AS c FROM r GROUP BY seg),
off AS (SELECT seg, coalesce(sum(c) OVER (ORDER BY seg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM n)
SELECT CAST(off.o + r.k AS BIGINT) AS out_pos, r.ord, r.variable, r.label AS generic_label_en,
       r.value_labels AS responses_en, 'Cycle 2' AS cycle
FROM r JOIN off USING (seg)
),
n1 AS (SELECT count(*) AS n FROM c1),
seq AS (
  SELECT row_number() OVER (ORDER BY line_no) AS seq, variable, generic_label_en, responses_en, cycle FROM c1
  UNION ALL
  SELECT (SELECT n FROM n1) + row_number() OVER (ORDER BY out_pos), variable, generic_label_en, responses_en, cycle FROM c2),
occ AS (SELECT seq, variable, row_number() OVER (PARTITION BY variable ORDER BY seq) AS occurrence
        FROM seq WHERE variable IS NOT NULL)
SELECT CAST(seq AS BIGINT) AS seq, variable, CAST(occurrence AS INTEGER) AS occurrence FROM occ WHERE occurrence >= 2
