"""The nearest cheaper station, found in a tree of places.

Places are points on the unit sphere, where a straight line grows with the
great-circle distance, so neither poles nor the date line need care.  The
tree splits a cube around the sphere into 4 x 4 x 4 cells, and each again,
until a cell holds few places.  Every node keeps the lowest price below it,
for each fuel apart, and the box that its places fill.

All stations descend the tree together, one level a step.  A station drops
nodes without a cheaper price.  The farthest corner of the nearest node left
bounds its distance to a cheaper station, which drops all nodes farther
away.  So few nodes stay with each station, also where stations are dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.plans.analytics import PRICE
from forecourt.session import new_work_folder

EARTH_KM = 6371.0088
DEEPEST = 10  # cells of 12 metres
FEW = 8
AXES = ("_x", "_y", "_z")


def _on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cell(level: int) -> Column:
    """The cell of a level that holds a place, as text of its digits: a prefix of those below it."""
    def digit(step: int) -> Column:
        parts = [F.pmod(F.floor((F.col(a) + 1) * (4 ** step / 2.0000001)), F.lit(4)) for a in AXES]
        return F.chr((parts[0] * 16 + parts[1] * 4 + parts[2] + 48).cast("long"))
    return F.concat(F.lit(""), *[digit(step) for step in range(1, level + 1)])


def price_tree(sellers: DataFrame) -> DataFrame:
    """Nodes (fueltype, parent, cell, level, low, box, seller) of all places with a price.

    A place is a leaf without a cell of its own; its parent is the first cell
    with at most ``FEW`` places, or one of the deepest level.
    """
    place = F.min(F.struct(PRICE, "stationcode"))
    places = (sellers.groupBy("fueltype", *AXES).agg(place.alias("_cheapest"))
              .withColumn("_path", _cell(DEEPEST)))
    levels = F.sequence(F.lit(0), F.lit(DEEPEST))
    box = [f(a).alias(f"{name}{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))]
    cells = (places.withColumn("level", F.explode(levels))
             .groupBy("fueltype", "level", F.expr("left(_path, level)").alias("cell"))
             .agg(F.count(F.lit(1)).alias("_places"), F.min(f"_cheapest.{PRICE}").alias("low"), *box))
    leaf = (F.col("_places") <= FEW) | (F.col("level") == DEEPEST)
    points = (places.withColumn("level", F.explode(levels)).withColumn("cell", F.expr("left(_path, level)"))
              .join(cells.where(leaf).select("fueltype", "level", "cell"), ["fueltype", "level", "cell"])
              .groupBy("fueltype", *AXES, "_cheapest")
              .agg(F.min_by("cell", "level").alias("parent"), (F.min("level") + 1).alias("level"))
              .select("fueltype", "parent", F.lit(None).cast("string").alias("cell"), "level",
                      F.col(f"_cheapest.{PRICE}").alias("low"), F.col("_cheapest.stationcode").alias("seller"),
                      *[F.col(a).alias(f"{name}{a}") for a in AXES for name in ("low", "high")]))
    # Only cells in one with many places are needed.
    many = cells.where(~leaf).select("fueltype", F.col("cell").alias("parent"))
    inner = (cells.where("level > 0").withColumn("parent", F.expr("left(cell, level - 1)"))
             .join(many, ["fueltype", "parent"], "left_semi")
             .select("fueltype", "parent", "cell", "level", "low", F.lit(None).cast("string").alias("seller"),
                     *[f"{name}{a}" for a in AXES for name in ("low", "high")]))
    return inner.unionByName(points)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_cheaper_station(latest: DataFrame) -> DataFrame:
    """For each station and fuel of ``latest``, the nearest station that sells it for less.

    Of several equally near, the cheapest, then the one with the smallest
    code.  Stations without a price, without coordinates (0, 0 means none), or
    with no cheaper station anywhere have NULLs.
    """
    spark = latest.sparkSession
    folder = new_work_folder(spark, "nearby")
    # Read twice, for the sellers and for the result.
    latest = _stored(latest.select("stationcode", "fueltype", PRICE, "latitude", "longitude"), f"{folder}/latest")
    known = latest.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
                         "AND (latitude <> 0 OR longitude <> 0)").where(F.col(PRICE).isNotNull())
    sellers = known.select("stationcode", "fueltype", PRICE, *[c.alias(a) for a, c in zip(
        AXES, _on_sphere(F.col("latitude"), F.col("longitude")))])
    sellers = _stored(sellers, f"{folder}/sellers")
    # By level, so that Spark sees how small the upper ones are and broadcasts them.
    price_tree(sellers).write.partitionBy("level").parquet(f"{folder}/tree")
    tree = spark.read.schema(price_tree(sellers).schema).parquet(f"{folder}/tree")
    depth = tree.agg(F.max("level")).first()[0] or 0

    station = Window.partitionBy("stationcode", "fueltype")
    left = sellers.select("*", F.lit("").alias("parent"), F.lit(None).cast("struct<near: double, low: decimal(18,9), "
                                                                            "seller: string>").alias("found"))
    near = sum(F.pow(F.greatest(F.col(f"low{a}") - F.col(a), F.col(a) - F.col(f"high{a}"), F.lit(0.0)), F.lit(2))
               for a in AXES)
    far = sum(F.pow(F.greatest(F.abs(F.col(a) - F.col(f"low{a}")), F.abs(F.col(a) - F.col(f"high{a}"))), F.lit(2))
              for a in AXES)
    kept = sellers.columns
    for level in range(1, depth + 1):
        nodes = tree.where(F.col("level") == level).withColumnRenamed("parent", "_open").drop("level")
        # Places found already meet no node, and are dealt by station.
        opened = (left.withColumn("_open", F.coalesce("parent", F.concat(F.lit("*"), "stationcode"))).drop("parent")
                  .join(nodes, ["fueltype", "_open"], "left")
                  .where(F.col("found").isNotNull() | (F.col("low") < F.col(PRICE))))
        point = F.when(F.col("seller").isNotNull(), F.struct(near.alias("near"), "low", "seller"))
        left = (opened.select(*kept, F.col("cell").alias("parent"), F.coalesce("found.near", near).alias("_near"),
                              F.coalesce("found.near", far).alias("_far"), F.coalesce("found", point).alias("found"))
                .withColumn("_bound", F.min("_far").over(station))
                .where(F.col("_near") <= F.col("_bound")).drop("_near", "_far", "_bound"))
    best = left.groupBy("stationcode", "fueltype").agg(F.min("found").alias("_best"))
    km = 2 * EARTH_KM * F.asin(F.when(F.col("_best.near") < 4, F.sqrt("_best.near") / 2).when(F.col("_best.near") >= 4, 1.0))
    return (latest.select("stationcode", "fueltype", PRICE).join(best, ["stationcode", "fueltype"], "left")
            .select("stationcode", "fueltype", PRICE, F.col("_best.seller").alias("cheaper_stationcode"),
                    F.col("_best.low").alias("cheaper_price_cents_per_litre"), km.alias("distance_km")))
