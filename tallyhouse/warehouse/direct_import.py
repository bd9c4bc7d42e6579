"""Import one area's source rows directly into four flat tables, without validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    substr,
)

from tallyhouse import config
from tallyhouse.config import DEFAULT_CITY, Scope
from tallyhouse.functions.text import pad_code
from tallyhouse.operators.columns import literal_name
from tallyhouse.operators.joins import KeySet
from tallyhouse.operators.merging import union_all
from tallyhouse.schemas import JOBSEEKER_HEADERS
from tallyhouse.session import parallel_map, run_concurrently
from tallyhouse.sources import delimited
from tallyhouse.sources.delivery import Delivery, is_parquet
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.store import Snapshot, Table, Warehouse

TURNOUT = Table("stg_general_results", "stg")
VOTES = Table("stg_candidats_results", "stg")
CRIME = Table("stg_delinquance", "stg")
JOBSEEKERS = Table("stg_chomage", "stg")

_LOCATION_COLUMNS = {
    TURNOUT: "id_brut_miom",
    VOTES: "id_brut_miom",
    CRIME: "code_commune",
    JOBSEEKERS: "code_commune",
}


def _with_municipality_code(df: DataFrame, code_col: str) -> DataFrame:
    padded_code = pad_code(
        literal_name(code_col).cast("string"), config.CODE_WIDTHS["code_commune"]
    )
    return df.withColumn("code_commune", padded_code)


def _filter_crime_by_municipality(
    municipalities_df: DataFrame, crime_df: DataFrame
) -> DataFrame:
    """Filter crime rows by municipality, matching on the raw code to allow predicate pushdown.

    The raw code may lack leading zeros, so every zero-padding variant of each code is matched.
    """
    code = col("code_commune")
    width = config.CODE_WIDTHS["code_commune"]
    suffixes = array(*(substr(code, lit(start + 1)) for start in range(width + 1)))
    code_variants = F.filter(suffixes, lambda suffix: pad_code(suffix, width) == code)
    key_set = KeySet(
        municipalities_df.select(code).distinct().select(explode(code_variants)), "col"
    )
    return _with_municipality_code(
        key_set.keep(crime_df, col("codgeo_2025").cast("string")), "codgeo_2025"
    )


def _read_jobseeker_series(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read the configured series for every sex and age band, using the source headers as names."""
    code_col, series_col, category_col = (
        JOBSEEKER_HEADERS[name]
        for name in ("code_commune", "type_donnees", "categorie")
    )
    path = delivery.jobseekers
    if is_parquet(path):
        df = spark.read.parquet(path).withColumnsRenamed(JOBSEEKER_HEADERS)
    else:
        df = delimited.read_with_inferred_schema(
            spark, path, (code_col, series_col, category_col), delivery.multiline
        )
    return _with_municipality_code(df, code_col).filter(
        (literal_name(series_col) == config.JOBSEEKER_SERIES)
        & (literal_name(category_col) == config.JOBSEEKER_CATEGORY)
    )


def extract_area_tables(
    turnout_df: DataFrame, delivery: Delivery
) -> dict[Table, DataFrame]:
    """Filter the other three sources to the stations and municipalities in ``turnout_df``."""
    spark = turnout_df.sparkSession

    def filter_by_location(location_col: str, df: DataFrame) -> DataFrame:
        return KeySet(turnout_df, location_col).keep(df, col(location_col))

    filtered_dfs = run_concurrently(
        spark,
        lambda: filter_by_location("id_brut_miom", spark.read.parquet(delivery.votes)),
        lambda: _filter_crime_by_municipality(
            turnout_df, spark.read.parquet(delivery.crime)
        ),
        lambda: filter_by_location(
            "code_commune", _read_jobseeker_series(spark, delivery)
        ),
    )
    return dict(zip((VOTES, CRIME, JOBSEEKERS), filtered_dfs))


def import_area(
    warehouse: Warehouse, delivery: Delivery, scope: Scope = DEFAULT_CITY
) -> Snapshot:
    """Overwrite the data and schema of the four flat tables with the area's raw source rows.

    ``scope`` filters turnout, whose stations and municipalities then filter the other sources.
    """
    spark, txn = warehouse.spark, warehouse.draft()
    turnout_df = spark.read.parquet(delivery.turnout).filter(
        staging.TURNOUT.wanted(scope)
    )
    txn.replace(TURNOUT, _with_municipality_code(turnout_df, "code_commune"))
    tables = extract_area_tables(txn.read(TURNOUT.name), delivery)
    parallel_map(spark, lambda table: txn.replace(table, tables[table]), tables)
    return txn.publish()


def import_counts(snapshot: Snapshot) -> DataFrame:
    """Count the rows, columns and distinct stations or municipalities in each imported table."""

    def compute_counts(name: str, location_col: Column) -> DataFrame:
        df = snapshot.read(name)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            count_distinct(location_col).alias("place_count"),
        )

    return union_all(
        compute_counts(table.name, col(column))
        for table, column in _LOCATION_COLUMNS.items()
    )
