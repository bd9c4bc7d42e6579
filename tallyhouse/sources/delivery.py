"""Locate and read a delivery: a set of the four source datasets that arrive together."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources import delimited, files, parquet

SOURCE_SCHEMAS = {
    "turnout": schemas.TURNOUT,
    "votes": schemas.VOTES,
    "crime": schemas.CRIME,
    "jobseekers": schemas.JOBSEEKERS,
}


def is_parquet(path: str) -> bool:
    """Return whether the path has a Parquet extension. Other paths are treated as text."""
    return path.rstrip("/").lower().endswith(".parquet")


def table_name(path: str) -> str:
    """Return the source's file name without its extension."""
    return PurePosixPath(path).stem


@dataclass(frozen=True)
class Delivery:
    """Paths and read options for a delivery's four sources. Each path is a file or directory.

    Attributes:
        turnout: Parquet, about one row per election and polling station.
        votes: Parquet, about one row per election, station and candidate.
        crime: Parquet, about one row per municipality, year and offence.
        jobseekers: Semicolon-delimited text with French headers or, if the path ends in
            ``.parquet``, a table with the same twelve string columns.
        number: Delivery number, recorded on the warehouse rows that this delivery writes.
        convert_types: Whether to cast Parquet columns to the declared types.
        multiline: Whether quoted job-seeker fields may contain line breaks.
    """

    turnout: str
    votes: str
    crime: str
    jobseekers: str
    number: int = 1
    convert_types: bool = False
    multiline: bool = False

    @classmethod
    def in_folder(cls, folder: str, suffix: str = "raw", number: int = 1) -> Delivery:
        """Create a delivery from the ``<source>_<suffix>.parquet`` files in a directory."""
        paths = {
            name: files.join(folder, f"{name}_{suffix}.parquet")
            for name in SOURCE_SCHEMAS
        }
        return cls(**paths, number=number)

    def path(self, source: str) -> str:
        """Return the path of the named source."""
        return getattr(self, source)

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the named source with its declared schema."""
        path = self.path(source)
        if source == "jobseekers" and not is_parquet(path):
            return delimited.read_by_header(
                spark, path, schemas.JOBSEEKER_HEADERS, self.multiline
            )
        return parquet.read_with_schema(
            spark, path, SOURCE_SCHEMAS[source], self.convert_types
        )
