-- needs: stage_turnout, dim_station
SELECT
    id_brut_miom, column_name, count(DISTINCT reported) AS value_count,
    min(reported) AS smallest_value, max(reported) AS greatest_value, kept_value
FROM (UNPIVOT stage_turnout ON COLUMNS('^(code|libelle)_') INTO NAME column_name VALUE reported)
LEFT JOIN (
    UNPIVOT dim_station ON COLUMNS('^(code|libelle)_') INTO NAME column_name VALUE kept_value
) USING (id_brut_miom, column_name)
GROUP BY ALL
HAVING value_count > 1
