-- Catalog items and cycle 2 labels joined on the upper-cased name.
SELECT i.row_ord, l.ord AS label_ord,
       CASE WHEN i.row_ord IS NOT NULL THEN i.variable ELSE upper(l.variable) END AS variable,
       CASE WHEN i.row_ord IS NOT NULL THEN i.cycle ELSE 'Cycle 2' END AS cycle,
       coalesce(CASE WHEN l.value_labels = 'NULL' THEN NULL ELSE l.value_labels END, i.responses_en) AS responses_en,
       coalesce(l.label, i.generic_label_en) AS generic_label_en
FROM var_catalog i FULL OUTER JOIN cycle2_labels l ON upper(i.variable) = upper(l.variable)
