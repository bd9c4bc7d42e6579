-- Each complete row's voting measures next to each of its context measures.
-- needs: complete_features
SELECT id_election, annee, vote_column, socio_column, vote, socio
FROM (
    UNPIVOT complete_features
    ON COLUMNS('^(taux|winner_ratio|margin)_') INTO NAME vote_column VALUE vote
) JOIN (
    UNPIVOT complete_features ON COLUMNS('^(delinq|chomage)_') INTO NAME socio_column VALUE socio
) USING (id_election, annee, id_brut_miom)
