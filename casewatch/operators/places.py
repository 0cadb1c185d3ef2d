"""District codes: an agreed name for each, and place names filled in from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACE_COLUMNS = ("department", "province", "district")


def district_code(ubigeo: Column | str = "ubigeo") -> Column:
    """The six-digit district code; five digits have lost a leading zero, anything else is no code."""
    code = F.col(ubigeo) if isinstance(ubigeo, str) else ubigeo
    return F.when(code.rlike(r"\A[0-9]{5,6}\z"), F.lpad(code, 6, "0"))


def district_directory(cases: DataFrame) -> DataFrame:
    """One row per district code: its most frequent place names, its cases and how many names it goes by.

    Only rows that name department, province and district vote. On a tie the
    names that come first win. The rows are counted per code and names first, so
    a code with most of the cases is a few rows by the time it is ranked.
    """
    named = F.lit(True)
    for name in PLACE_COLUMNS:
        named = named & F.col(name).isNotNull()
    names = cases.groupBy(district_code().alias("ubigeo"), *PLACE_COLUMNS).agg(F.count("*").alias("rows"))
    best = F.min(F.when(named, F.struct(-F.col("rows"), *PLACE_COLUMNS)))
    return (
        names.where(F.col("ubigeo").isNotNull())
        .groupBy("ubigeo")
        .agg(best.alias("best"), F.sum("rows").alias("cases"), F.count_if(named).alias("name_variants"))
        .select("ubigeo", *[F.col(f"best.{name}").alias(name) for name in PLACE_COLUMNS], "cases", "name_variants")
    )


def complete_places(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Rows with their missing place names taken from the directory, and lost leading zeros restored.

    A name is missing when it is null or `NA`. If a name that the row has differs
    from the directory's, the row keeps what it has. The directory has at most
    one row per district code, a million in all, so it is broadcast.
    """
    known = directory.where(F.col("district").isNotNull()).select(
        F.col("ubigeo").alias("known_code"), *[F.col(name).alias(f"known_{name}") for name in PLACE_COLUMNS]
    )
    joined = rows.withColumn("ubigeo", F.coalesce(district_code(), "ubigeo")).join(
        F.broadcast(known), F.col("ubigeo") == F.col("known_code"), "left"
    )
    missing = {name: F.col(name).isNull() | (F.col(name) == "NA") for name in PLACE_COLUMNS}
    agrees = F.col("known_code").isNotNull()
    for name in PLACE_COLUMNS:
        agrees = agrees & (missing[name] | (F.col(name) == F.col(f"known_{name}")))
    filled = joined.withColumn("agrees", agrees)
    filled = filled.withColumns({
        name: F.when(F.col("agrees") & missing[name], F.col(f"known_{name}")).otherwise(F.col(name)) for name in PLACE_COLUMNS
    })
    return filled.select(*rows.columns)
