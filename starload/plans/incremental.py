"""Month-by-month refresh of the visit fact.

The fact is stored partitioned by ``month_id`` (yyyyMM of the visit date). A refresh
compares yesterday's and today's operational visits row by row, finds the months
that hold a changed, added or removed visit, rebuilds the fact for those months
only and overwrites just those partitions. Unchanged months are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.warehouse import FACT_VISIT_COLUMNS, Dimensions, fact_visits

VISIT_COLUMNS = ["visit_id", "visit_ts", "clinic", "patient_id", "doctor_id", "procedure_id",
                 "charge"]


def month_of(ts) -> F.Column:
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def with_month(fact: DataFrame, dims: Dimensions) -> DataFrame:
    d = dims.calendar.date_of_key(F.col("date_key"))
    return fact.withColumn("month_id", month_of(d))


def write_fact_by_month(fact: DataFrame, dims: Dimensions, path: str) -> None:
    """Store the fact split into one folder per month."""
    with_month(fact, dims).write.mode("overwrite").partitionBy("month_id").parquet(path)


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months (of either version's visit time) of visits added, removed or altered.

    A row hash over all columns finds altered rows; the outer join is on visit_id.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.col("visit_id").alias("visit_id"),
                         F.xxhash64(*[F.col(c) for c in VISIT_COLUMNS]).alias(f"_h{tag}"),
                         month_of(F.col("visit_ts")).alias(f"_m{tag}"))
    j = side(old, "o").join(side(new, "n"), "visit_id", "full_outer")
    diff = j.where(~F.col("_ho").eqNullSafe(F.col("_hn")))
    return (diff.select(F.explode(F.array("_mo", "_mn")).alias("month_id"))
            .where(F.col("month_id").isNotNull()).distinct())


def refresh_by_month(path: str, old_visits: DataFrame, new_visits: DataFrame,
                     dims: Dimensions) -> DataFrame:
    """Rewrite only the changed months of the fact at ``path``; return the whole fact.

    The changed months form a small table (at most one row per month), which is
    broadcast to select today's visits of those months; the rebuilt partitions are
    written with dynamic partition overwrite, leaving all other months untouched.
    """
    spark = new_visits.sparkSession
    months = changed_months(old_visits, new_visits)
    month_list = [r["month_id"] for r in months.collect()]
    if month_list:
        todays = new_visits.where(month_of(F.col("visit_ts")).isin(month_list))
        rebuilt = with_month(fact_visits(todays, dims), dims)
        (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_id").parquet(path))
        present = {r["month_id"] for r in rebuilt.select("month_id").distinct().collect()}
        stored = {r["month_id"] for r in
                  spark.read.parquet(path).select("month_id").distinct().collect()}
        emptied = [m for m in month_list if m in stored and m not in present]
        if emptied:
            _clear_months(spark, path, emptied)
    return spark.read.parquet(path).select(*FACT_VISIT_COLUMNS)


def _clear_months(spark, path: str, months: list[int]) -> None:
    """Overwrite months whose visits all went away with no rows.

    A static-partition INSERT OVERWRITE through a catalog table over the fact's
    folder replaces exactly those partitions; the writer, not this code, owns the
    file handling.
    """
    name = f"_fact_visits_months_{abs(hash(path))}"
    table = spark.catalog.createTable(name, path=path, source="parquet")
    try:
        spark.sql(f"MSCK REPAIR TABLE {name}")
        fields = [f for f in table.schema.fields if f.name != "month_id"]
        empty = spark.createDataFrame([], table.select(*[f.name for f in fields]).schema)
        empty.createOrReplaceTempView(f"{name}_empty")
        cols = ", ".join(f.name for f in fields)
        for m in months:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (month_id = {int(m)}) "
                      f"SELECT {cols} FROM {name}_empty")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(f"{name}_empty")
