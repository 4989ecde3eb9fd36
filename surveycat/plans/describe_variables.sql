-- The detail record of every catalog row.
SELECT row_ord, variable, generic_label_en AS label, cycle, "none" AS availability, trend,
       CASE WHEN trend = 'Soft' THEN soft_trend_explanation END AS explanation,
       trend_var, question_text_en, responses_en, question_text_de, responses_de,
       concat_ws(', ', trend_var, ref_variables) AS related
FROM var_catalog
