"""Two small synthetic deliveries with a high proportion of edge-case values."""

from __future__ import annotations

import math
import random
from pathlib import Path

from tallyhouse import config, schemas
from tests.support import crime, jobseekers, turnout, make_vote, write_delivery

ELECTIONS = (
    "2017_pres_t1",
    "2020_muni_t1",
    "2020_muni_t2",
    "2020_muni_2",
    "2021_regi_tt1_bis",
    "2022",
    "2022_legi",
    "2022_legi_t1",
    "2022_legi_t2",
    "2022x__t",
)
INVALID_ELECTIONS = (
    None,
    "",
    " 2022_legi_t1",
    "2031_legi_T1",
    "2022_legi_t1\n",
    "2022_a_1234567890",
)
MUNICIPALITY_CODES = ("69001", "69002", "1004", "01004", "2A004", "971011", "", None)
NAMES = (
    "ROUX",
    "roux",
    "\tRoux\xa0",
    "Éa",
    "E\u0301a",
    "a|b",
    "\U0001f600",
    "\uffee",
    "",
    None,
)
LABELS = ("AZU", "azu", "AZU ", "BRU", "CEL", "", None)
PERIODS = (
    "2019-T4",
    "2020-T4",
    " 2021-T4\t",
    "2021-T4",
    "2021-T7",
    "2021-Q4",
    "2021",
    "",
    None,
)
COUNTS = (
    "12",
    " 7\xa0",
    "12.7",
    "-3.9",
    ".5e2",
    "+4.",
    "12d",
    "1 234",
    "3e10",
    "NA",
    "",
    None,
)


def _generate_source_rows(
    rng: random.Random, elections: tuple, stations: list
) -> dict[str, list[dict]]:
    def random_count() -> int | None:
        return rng.choice([None, 0, *(rng.randrange(500) for _ in range(20))])

    def random_ratio() -> float | None:
        return rng.choice(
            [None, math.nan, math.inf, *(rng.randrange(400) / 4 for _ in range(30))]
        )

    def random_election_id() -> str | None:
        return rng.choice(elections * 6 + INVALID_ELECTIONS)

    def make_turnout_row() -> dict:
        return turnout(
            random_election_id(),
            rng.choice(stations),
            code_departement=rng.choice(["69", "69", "69", "7", "971", None]),
            code_commune=rng.choice(MUNICIPALITY_CODES + ("69001", "69002") * 8),
            libelle_commune=rng.choice(
                ["Lyon", "LYON 3e", " Lyon", "Foy-lès-Lyon", "", None]
            ),
            code_bv=rng.choice(["1", "0001", "12345", None]),
            code_canton=rng.choice(["01", None]),
            **{name: random_count() for name in schemas.TURNOUT_COUNTS},
            **{name: random_ratio() for name in schemas.TURNOUT_RATIOS},
        )

    def make_vote_row() -> dict:
        return make_vote(
            rng.choice(NAMES),
            rng.choice([None, 0, 5, 5, 10, 2_000_000_000]),
            random_election_id(),
            rng.choice([*stations, "nowhere"]),
            nuance=rng.choice(LABELS),
            code_commune=rng.choice(MUNICIPALITY_CODES),
            libelle_etendu_liste=rng.choice(["long " * 50, "", None]),
            no_panneau=random_count(),
            ratio_voix_exprimes=random_ratio(),
        )

    def make_crime_row() -> dict:
        return crime(
            rng.choice([2016, 2019, 2020, 2021, None]),
            rng.choice(MUNICIPALITY_CODES),
            rng.choice([*config.OFFENCES.values(), "vols de véhicule", None]),
            unite_de_compte=rng.choice(["Plainte", "Victime", None]),
            est_diffuse=rng.choice(["oui", "non", None]),
            nombre=random_count(),
            taux_pour_mille=random_ratio(),
            complement_info_taux=random_ratio(),
        )

    def make_jobseekers_row() -> dict:
        return jobseekers(
            rng.choice(COUNTS),
            rng.choice(PERIODS),
            rng.choice(MUNICIPALITY_CODES),
            code_departement=rng.choice(["69", "69", "1", ""]),
            nom_commune=rng.choice(
                ['Ville; dite "la Neuve"', "two\nlines", " ", "\\", "", None]
            ),
            sexe=rng.choice(["Total"] * 5 + ["Femmes", None]),
            tranche_age=rng.choice([*config.AGE_BANDS.values(), "total"]),
        )

    return {
        "turnout": [make_turnout_row() for _ in range(300)],
        "votes": [make_vote_row() for _ in range(1_500)],
        "crime": [make_crime_row() for _ in range(700)],
        "jobseekers": [make_jobseekers_row() for _ in range(1_200)],
    }


def write_edge_case_deliveries(folder: Path, seed: int = 7) -> str:
    """Write an initial delivery and an overlapping follow-up, and return their directory."""
    rng = random.Random(seed)
    stations = [f"s{i}" for i in range(40)]
    write_delivery(
        folder, 1, **_generate_source_rows(rng, ELECTIONS, [*stations[:30], "", None])
    )
    follow_up_elections = (*ELECTIONS[4:], "2025_legi_t1")
    follow_up_rows = _generate_source_rows(
        rng, follow_up_elections, [*stations[15:], None]
    )
    follow_up_rows["votes"] += [
        make_vote("AAA", 10, ELECTIONS[0], station) for station in stations
    ]
    write_delivery(folder, 2, **follow_up_rows)
    return str(folder)
