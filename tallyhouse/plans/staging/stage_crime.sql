-- needs: judged_crime
SELECT
    codgeo_2025 AS code_commune,
    * EXCLUDE (codgeo_2025, reason) REPLACE (
        if(isfinite(taux_pour_mille), taux_pour_mille, NULL) AS taux_pour_mille,
        if(isfinite(complement_info_nombre), complement_info_nombre, NULL)
            AS complement_info_nombre,
        if(isfinite(complement_info_taux), complement_info_taux, NULL) AS complement_info_taux
    )
FROM judged_crime
WHERE reason IS NULL
