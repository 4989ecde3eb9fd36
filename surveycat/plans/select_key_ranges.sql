-- Cycle 2 label rows kept: the country id rows, then two inclusive positional ranges.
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
