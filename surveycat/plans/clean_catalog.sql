-- Final text cleanup of the stored catalog.
SELECT row_ord, variable, question_text_en, question_text_de,
       CASE WHEN r1 = 'numeri0)' THEN 'Numeric' ELSE r1 END AS responses_en,
       NULLIF(replace(replace(responses_de, chr(132), ''), chr(147), ''), '#VALUE!') AS responses_de,
       constructed_vars, ref_variables, generic_label_de,
       regexp_replace(generic_label_en, '\bCBA\b', 'CBA (Computer-based assessment)', 'g') AS generic_label_en,
       cycle, soft_trend_explanation,
       CASE WHEN trend = 'New in Cy2' THEN 'Cy2 only' ELSE trend END AS trend, trend_var, "none"
FROM (SELECT *, regexp_replace(regexp_replace(responses_en, 'c\(', '', 'g'), '=\s?(10|[1-5])\)', '=\1', 'g') AS r1
      FROM var_catalog)
