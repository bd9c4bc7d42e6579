"""Election ids such as ``2022_legi_t1`` and quarters such as ``2021-T4``.

The parsers give null on malformed text instead of raising, because the optimizer may evaluate
them ahead of the filter that removes such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, rlike, split_part, substring

from tallyhouse.functions.text import strip_space


def _election_id_field(election: Column | str, position: int) -> Column:
    return split_part(election, lit("_"), lit(position))


def _election_round_digits(election: Column | str) -> Column:
    return replace(_election_id_field(election, 3), lit("t"))


def is_election_id(election: Column | str) -> Column:
    """Check whether an id starts with a year and its third field, if any, is a round number."""
    has_year = rlike(election, lit(r"\A[0-9]{4}"))
    return has_year & _election_round_digits(election).rlike(r"\A[0-9]{0,9}\z")


def election_year(election: Column | str = "id_election") -> Column:
    """Extract the leading year from an election id."""
    return substring(election, 1, 4).try_cast("int")


def parse_election_id(election: Column | str = "id_election") -> dict[str, Column]:
    """Parse an election id into ``annee``, ``election_type`` and ``tour`` columns."""
    return {
        "annee": election_year(election),
        "election_type": _election_id_field(election, 2),
        "tour": _election_round_digits(election).try_cast("int"),
    }


def is_quarter(period: Column | str) -> Column:
    """Check whether a trimmed period matches ``YYYY-TN``. Any digit is accepted as the quarter."""
    return strip_space(period).rlike(r"\A[0-9]{4}-T[0-9]\z")


def parse_quarter(period: Column | str) -> dict[str, Column]:
    """Parse a well-formed period into ``annee`` and ``trimestre`` columns."""
    stripped = strip_space(period)
    return {
        "annee": substring(stripped, 1, 4).try_cast("int"),
        "trimestre": substring(stripped, 7, 1).try_cast("int"),
    }
