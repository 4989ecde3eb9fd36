-- Catalog rows left after the exclusion rules.
WITH r AS (SELECT variable, target_col, value FROM fix_rules WHERE kind = 'exclude'),
cells AS (
  SELECT row_ord, variable, col, val FROM (
    SELECT row_ord, variable, 'variable' AS col, variable AS val FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'question_text_en', question_text_en FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'question_text_de', question_text_de FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'responses_en', responses_en FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'responses_de', responses_de FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'constructed_vars', constructed_vars FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'ref_variables', ref_variables FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'generic_label_de', generic_label_de FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'generic_label_en', generic_label_en FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'cycle', cycle FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'soft_trend_explanation', soft_trend_explanation FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'trend', trend FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'trend_var', trend_var FROM var_catalog
    UNION ALL SELECT row_ord, variable, 'none', "none" FROM var_catalog)),
removed AS (
  SELECT DISTINCT c.row_ord FROM var_catalog c JOIN r ON r.variable = c.variable AND r.target_col IS NULL
  UNION
  SELECT DISTINCT x.row_ord FROM cells x JOIN r ON r.variable = x.variable AND r.target_col = x.col
  WHERE (r.value IS NULL AND x.val IS NULL) OR (r.value IS NOT NULL AND x.val = r.value))
SELECT row_ord, variable FROM var_catalog WHERE row_ord NOT IN (SELECT row_ord FROM removed)
