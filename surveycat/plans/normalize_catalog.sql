-- Null stand-ins to nulls; default strict trend for variables of both cycles.
WITH n AS (
  SELECT row_ord, NULLIF(variable, '') AS variable, NULLIF(question_text_en, '') AS question_text_en,
         NULLIF(question_text_de, '') AS question_text_de,
         CASE WHEN responses_en IN ('', 'NULL', '#VALUE!') THEN NULL ELSE responses_en END AS responses_en,
         CASE WHEN responses_de IN ('', 'NULL', '#VALUE!') THEN NULL ELSE responses_de END AS responses_de,
         NULLIF(constructed_vars, '') AS constructed_vars, NULLIF(ref_variables, '') AS ref_variables,
         NULLIF(generic_label_de, '') AS generic_label_de, NULLIF(generic_label_en, '') AS generic_label_en,
         NULLIF(cycle, '') AS cycle, NULLIF(soft_trend_explanation, '') AS soft_trend_explanation,
         NULLIF(trend, '') AS trend, NULLIF(trend_var, '') AS trend_var, NULLIF("none", '') AS "none"
  FROM var_catalog)
SELECT row_ord, variable, question_text_en, question_text_de, responses_en, responses_de, constructed_vars,
       ref_variables, generic_label_de, generic_label_en, cycle, soft_trend_explanation,
       CASE WHEN trend IS NULL AND cycle = 'both' THEN 'Strict' ELSE trend END AS trend, trend_var, "none"
FROM n
