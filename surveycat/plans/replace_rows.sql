-- Catalog rows without a curated name, plus the curated rows (stored position null).
WITH cur AS (SELECT * FROM extra_vars WHERE list_name = 'replacement')
SELECT row_ord, variable, question_text_de, question_text_en, responses_de, responses_en, constructed_vars,
       ref_variables, generic_label_de, generic_label_en, cycle, soft_trend_explanation, trend, trend_var
FROM var_catalog WHERE variable NOT IN (SELECT variable FROM cur WHERE variable IS NOT NULL)
UNION ALL
SELECT CAST(NULL AS BIGINT), variable, question_text_de, question_text_en, responses_de, responses_en, constructed_vars,
       ref_variables, generic_label_de, generic_label_en, cycle, soft_trend_explanation, trend, trend_var
FROM cur
