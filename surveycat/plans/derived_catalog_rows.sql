-- Derived variables as catalog rows valid for both cycles.
SELECT variable, question_text_de, '[derived var]' AS question_text_en, responses_de, responses_en,
       constructed_vars, ref_variables, generic_label_de, generic_label_en, 'both' AS cycle,
       soft_trend_explanation, trend, trend_var
FROM extra_vars WHERE list_name = 'derived' AND variable IS NOT NULL
