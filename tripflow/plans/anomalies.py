"""Reports on trips and files that exact checks pass: drifted values, misfit fares and trips landed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.scalar import recover_int
from tripflow.operators.regression import huber_fits, predicted
from tripflow.session import shared_dir

DRIFT_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")


def value_drift(values: DataFrame, files: DataFrame, columns=DRIFT_COLUMNS, buckets: int = 256) -> DataFrame:
    """Per landing file and column, the Kolmogorov-Smirnov distance to the same fleet's file of the month before.

    ``values`` has file_name and the columns as DOUBLE; ``files`` has file_name, fleet and data_month. The rows
    are read once and counted per distinct value. Running counts are taken within ranges of values, on top of
    what the ranges before hold, so no task orders all values of a file.
    """
    shared_dir(values.sparkSession)
    long = values.unpivot("file_name", list(columns), "column_name", "value").where("value IS NOT NULL")
    counted = long.groupBy("file_name", "column_name", "value").agg(F.count("*").alias("n")).checkpoint()

    earlier = files.groupBy("fleet", F.add_months("data_month", 1).alias("data_month")).agg(F.min("file_name").alias("previous_file"))
    files = files.join(earlier, ["fleet", "data_month"], "left").select("file_name", "previous_file")
    sides = files.selectExpr("file_name AS file", "file_name", "1 AS own", "0 AS old").unionAll(
        files.where("previous_file IS NOT NULL").selectExpr("file_name", "previous_file", "0", "1")
    )
    both = counted.join(sides, "file_name").groupBy("file", "column_name", "value").agg(
        F.sum(F.col("n") * F.col("own")).alias("own"), F.sum(F.col("n") * F.col("old")).alias("old")
    )
    bounds = counted.groupBy("column_name").agg(F.percentile_approx("value", [k / buckets for k in range(1, buckets)], 10 * buckets).alias("bounds"))
    both = both.join(bounds, "column_name").withColumn("bucket", F.expr("size(filter(bounds, b -> b < value))")).drop("bounds")

    key = ["file", "column_name"]
    whole = Window.partitionBy(*key)
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    masses = both.groupBy(*key, "bucket").agg(F.sum("own").alias("o"), F.sum("old").alias("p")).select(
        *key, "bucket",
        F.coalesce(F.sum("o").over(before), F.lit(0)).alias("own_before"), F.sum("o").over(whole).alias("own_all"),
        F.coalesce(F.sum("p").over(before), F.lit(0)).alias("old_before"), F.sum("p").over(whole).alias("old_all"),
    )
    upto = Window.partitionBy(*key, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side: (F.col(f"{side}_before") + F.sum(side).over(upto)) / F.nullif(F.col(f"{side}_all"), F.lit(0))
    found = both.join(masses, [*key, "bucket"]).select(*key, "own_all", "old_all", F.abs(share("own") - share("old")).alias("gap"))
    found = found.groupBy(*key).agg(F.max("own_all").alias("own"), F.max("old_all").alias("old"), F.max("gap").alias("distance"))

    every = files.select("file_name", "previous_file", F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return every.join(found.withColumnRenamed("file", "file_name"), ["file_name", "column_name"], "left").select(
        "file_name", "column_name", "previous_file",
        F.coalesce("own", F.lit(0)).alias("value_count"),
        F.when(F.col("previous_file").isNotNull(), F.coalesce("old", F.lit(0))).alias("previous_count"),
        "distance",
    )


def implausible_fares(trips: DataFrame, fleets: list[str], most: float = 20.0) -> DataFrame:
    """Trips whose fare is more than ``most`` dollars off what their distance and duration suggest.

    ``trips`` has fleet, pickup_datetime, dropoff_datetime, trip_distance and fare_amount, and keeps its other
    columns. Each fleet's fares are explained by a robust line, which the wrong fares hardly move. Trips
    without a fare or with a distance outside (0, 100] miles are not judged.
    """
    minutes = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 60e6
    judged = trips.where("trip_distance > 0 AND trip_distance <= 100 AND NOT isnan(fare_amount)").withColumn("__minutes", minutes).where("__minutes IS NOT NULL")
    inputs = ["trip_distance", "__minutes"]
    fits = huber_fits(judged.select("fleet", "fare_amount", *inputs), "fleet", fleets, "fare_amount", inputs)
    expected = judged.withColumn("expected_fare", predicted("fleet", inputs, fits))
    return expected.where(F.abs(F.col("fare_amount") - F.col("expected_fare")) > most).drop("__minutes")


def corrected_trip_pairs(trips: DataFrame, seconds: int = 60, dollars: str = "1.00") -> DataFrame:
    """Pairs of different trips between the same zones whose times and amounts almost agree.

    ``trips`` are bronze rows of both fleets. Vendors are recovered as silver does, and amounts count in cents.
    Repeated rows are one trip; rows without vendor, zones, times or amount are left out. Trips meet by zones and a time slot as long as
    the tolerance, so a busy zone spreads over as many keys as it has slots; the later trip of a pair
    lies in the same slot or the next.
    """
    same = ["fleet", "vendor_id", "PULocationID", "DOLocationID"]
    own = ["pickup", "dropoff", "amount"]
    trips = trips.select(
        "fleet", recover_int("VendorID").alias("vendor_id"), "PULocationID", "DOLocationID", "file_name",
        F.col("pickup_datetime").alias("pickup"), F.col("dropoff_datetime").alias("dropoff"), F.col("total_amount").try_cast("decimal(18,2)").alias("amount"),
    )
    once = trips.dropna(subset=same + own).groupBy(*same, *own).agg(F.sort_array(F.collect_set("file_name")).alias("files"))
    slot = F.floor(F.unix_micros("pickup") / F.lit(seconds * 1_000_000))
    first = once.select(*same, slot.alias("slot"), *[F.col(c).alias(f"first_{c}") for c in (*own, "files")])
    second = once.select(*same, F.explode(F.array(slot, slot - 1)).alias("slot"), *[F.col(c).alias(f"second_{c}") for c in (*own, "files")])
    micros = seconds * 1_000_000
    return first.join(second, [*same, "slot"]).where(
        f"""struct(first_pickup, first_dropoff, first_amount) < struct(second_pickup, second_dropoff, second_amount)
        AND unix_micros(second_pickup) - unix_micros(first_pickup) <= {micros}
        AND abs(unix_micros(second_dropoff) - unix_micros(first_dropoff)) <= {micros}
        AND abs(second_amount - first_amount) <= {dollars}"""
    ).select(*same, *[f"{side}_{c}" for side in ("first", "second") for c in own], "first_files", "second_files")
