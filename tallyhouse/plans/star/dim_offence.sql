-- needs: stage_crime
SELECT indicateur, max(COLUMNS('unite_de_compte')) FROM stage_crime GROUP BY ALL
