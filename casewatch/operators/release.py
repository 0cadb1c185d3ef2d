"""Case counts that can be published without making a patient recognisable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_LEVELS = {
    "district": ("department", "province", "district"), "province": ("department", "province"),
    "department": ("department",), "country": (),
}
GROUPS = ("year", "age_group", "sex", "severity_level")


def public_release(cases: DataFrame, smallest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Released groups of at least `smallest` cases, each at the finest place level that allows it, and the rest.

    The cases of groups that are too small, and only those, are grouped again at
    the next level. Returns the released groups and the groups withheld at the
    last level. Every level starts from the sums of the one before.
    """
    released, left = None, cases.withColumnRenamed("case_count", "cases")
    for level, places in PLACE_LEVELS.items():
        groups = left.groupBy(*places, *GROUPS).agg(F.sum("cases").alias("cases"))
        names = [F.col(name) if name in places else F.lit(None).cast("string").alias(name) for name in PLACE_LEVELS["district"]]
        large = groups.where(F.col("cases") >= smallest).select(F.lit(level).alias("place_level"), *names, *GROUPS, "cases")
        released = large if released is None else released.unionByName(large)
        left = groups.where(F.col("cases") < smallest)
    return released, left
