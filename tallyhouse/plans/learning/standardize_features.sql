-- needs: cluster_inputs
SELECT id_election, id_brut_miom,
    if(
        count(DISTINCT COLUMNS('^(delinq|chomage|taux)_.*')) OVER () = 1,
        0,
        (COLUMNS('^(delinq|chomage|taux)_.*') - avg(COLUMNS('^(delinq|chomage|taux)_.*')) OVER ())
            / stddev_pop(COLUMNS('^(delinq|chomage|taux)_.*')) OVER ()
    ) AS "\0"
FROM cluster_inputs
