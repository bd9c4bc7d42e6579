-- needs: stage_votes
SELECT
    candidate_nk, sexe, nom, prenom, nuance, liste, libelle_abrege_liste, libelle_etendu_liste,
    nom_tete_liste, binome
FROM stage_votes
QUALIFY 1 = row_number() OVER (
    PARTITION BY candidate_nk
    ORDER BY sexe, nom, prenom, nuance, liste, libelle_abrege_liste, libelle_etendu_liste,
        nom_tete_liste, binome
)
