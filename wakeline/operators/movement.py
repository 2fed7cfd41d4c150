"""Movement patterns learned from many tracks: vessels sailing together, traffic lanes, type from behaviour.

Convoys are found on the regular minute grid of resampled tracks with the
same proximity join as encounters (time tolerance zero), so the work is a
join, a per-pair run detection and connected components. Lanes and types use
Spark ML estimators, which train with distributed passes over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators import graph, proximity
from wakeline.operators.sequence import time_chunk, with_previous, with_running_sum
from wakeline.sinks.writers import stored

#: A spell's number is its vessel's id times this, plus the minute since 1970 in which it began.
SPELL_MINUTES = 1 << 27


def together_minutes(resampled: DataFrame, max_distance_nm: float = 0.5) -> DataFrame:
    """Pairs of vessels within ``max_distance_nm`` of each other at the same resampled minute."""
    pts = resampled.select(
        "mmsi",
        F.col("minute").alias("event_time"),
        "lat",
        "lon",
        F.lit(None).cast("double").alias("sog"),
        F.lit(None).cast("double").alias("cog"),
        F.lit("").alias("name"),
        F.lit(None).cast("double").alias("length_m"),
    )
    params = proximity.ProximityParams(max_time_delta_seconds=0, max_candidate_distance_nm=max_distance_nm, time_bucket_seconds=60)
    pairs = proximity.proximity_pairs(pts, params)
    return pairs.select("mmsi_a", "mmsi_b", F.col("event_time_a").alias("minute"), "distance_nm")


def sustained_pair_runs(
    together: DataFrame, min_minutes: int = 30, max_gap_minutes: int = 2, chunk_seconds: int = 86400
) -> DataFrame:
    """Runs of minutes a vessel pair spends together, allowing short gaps; runs of at least ``min_minutes``."""
    key = ["mmsi_a", "mmsi_b"]
    chunk = time_chunk("minute", chunk_seconds)
    prev = with_previous(together, key, ["minute"], ["minute"], chunk)
    gap = F.unix_seconds("minute") - F.unix_seconds("prev_minute")
    flagged = prev.withColumn("_start", F.when(F.col("prev_minute").isNull() | (gap > 60 * max_gap_minutes), 1).otherwise(0))
    runs = with_running_sum(flagged, key, ["minute"], "_start", chunk, "_run").groupBy(*key, "_run").agg(
        F.min("minute").alias("start_time"),
        F.max("minute").alias("end_time"),
        F.count(F.lit(1)).alias("minutes_together"),
        F.avg("distance_nm").alias("mean_distance_nm"),
    )
    return runs.where(F.col("minutes_together") >= min_minutes).drop("_run")


def convoy_groups(runs: DataFrame) -> DataFrame:
    """Vessels sailing together at the same time, from sustained pair runs.

    A vessel's runs that overlap in time form one spell, and a run links the
    spells of its two vessels, so meeting one partner today and another next
    week makes two groups. One row per group and vessel: ``group_id`` (smallest
    vessel in the group) and ``group_start`` (when that vessel's first spell in
    the group began) name the group; then its number of vessels, the span of
    the vessel's spells and their minutes, each minute counted once.
    """
    sides = runs.select("mmsi_a", "mmsi_b", "start_time", "end_time").withColumn("mmsi", F.explode(F.array("mmsi_a", "mmsi_b")))
    by_start = Window.partitionBy("mmsi").orderBy("start_time", "end_time")
    before = F.max("end_time").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    began = F.when(before.isNull() | (before < F.col("start_time")), F.col("start_time"))
    sides = sides.withColumn("began", began).withColumn("began", F.last("began", ignorenulls=True).over(by_start))
    sides = stored(sides.withColumn("spell", F.col("mmsi") * SPELL_MINUTES + F.floor(F.unix_seconds("began") / 60)))

    links = sides.groupBy("mmsi_a", "mmsi_b", "start_time").agg(F.min("spell").alias("mmsi_a_"), F.max("spell").alias("mmsi_b_"))
    edges = graph.encounter_edges(links.select(F.col("mmsi_a_").alias("mmsi_a"), F.col("mmsi_b_").alias("mmsi_b")))
    groups = graph.connected_components(edges).select(F.col("mmsi").alias("spell"), "component_id")
    spells = sides.groupBy("mmsi", "spell").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"))
    minutes = (F.unix_seconds("end_time") - F.unix_seconds("start_time")) / 60 + 1
    members = spells.join(groups, "spell").groupBy("component_id", "mmsi").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum(minutes.cast("long")).alias("minutes_together"),
    )
    sizes = members.groupBy("component_id").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component_id").select(
        F.floor(F.col("component_id") / SPELL_MINUTES).alias("group_id"),
        F.timestamp_seconds(F.col("component_id") % SPELL_MINUTES * 60).alias("group_start"),
        "mmsi", "group_size", "start_time", "end_time", "minutes_together",
    )


def lane_features(points: DataFrame, course_weight_nm: float = 2.0) -> DataFrame:
    """Feature vectors for lane clustering: east/north position in nm and the course as a weighted unit vector."""
    from pyspark.ml.feature import VectorAssembler

    rad = F.radians("cog")
    feats = points.where(F.col("cog").isNotNull() & (F.col("cog") >= 0) & (F.col("cog") < 360)).withColumns(
        {
            "_x": F.col("lon") * 60.0 * F.cos(F.radians("lat")),
            "_y": F.col("lat") * 60.0,
            "_u": F.sin(rad) * course_weight_nm,
            "_v": F.cos(rad) * course_weight_nm,
        }
    )
    return VectorAssembler(inputCols=["_x", "_y", "_u", "_v"], outputCol="features").transform(feats)


def traffic_lane_clusters(points: DataFrame, k: int = 8, course_weight_nm: float = 2.0, seed: int = 7):
    """Cluster clean fixes on position and course with k-means.

    Returns ``(lanes, assigned)``: one row per lane (centre, mean course and
    speed, fixes, vessels) and every fix with its ``lane_id`` and distance to
    the lane centre in nm, for off-lane alerts.
    """
    from pyspark.ml.clustering import KMeans

    feats = lane_features(points, course_weight_nm)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="lane_id", maxIter=40).fit(feats)
    assigned = model.transform(feats)
    lanes = assigned.groupBy("lane_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.countDistinct("mmsi").alias("vessels"),
        F.avg("lat").alias("center_lat"),
        F.avg("lon").alias("center_lon"),
        F.avg("_u").alias("_mu"),
        F.avg("_v").alias("_mv"),
        F.avg("sog").alias("mean_sog"),
    )
    lanes = lanes.select(
        "lane_id", "fixes", "vessels", "center_lat", "center_lon",
        F.pmod(F.degrees(F.atan2("_mu", "_mv")), F.lit(360.0)).alias("mean_course"),
        "mean_sog",
    )
    centres = lanes.select("lane_id", F.col("center_lat").alias("_clat"), F.col("center_lon").alias("_clon"))
    from wakeline.functions.geo import haversine_nm

    out = assigned.join(F.broadcast(centres), "lane_id").select(
        "mmsi", "event_time", "lat", "lon", "sog", "cog", "lane_id",
        haversine_nm("lat", "lon", "_clat", "_clon").alias("distance_to_lane_center_nm"),
    )
    return lanes, out


# Ship types that say nothing about the vessel and are predicted instead.
UNINFORMATIVE_TYPES = ("Undefined", "Other")

FEATURE_COLUMNS = ["reports", "mean_sog", "sd_sog", "max_sog", "slow_share", "length_m", "width_m", "class_a"]


def vessel_behaviour(fixes: DataFrame) -> DataFrame:
    """Per vessel: report count, speed statistics, share of slow reports, usual size and transponder class.

    ``fixes`` are typed reports with valid id and time; speed sentinels
    (102.3 and above) are ignored. One aggregation per vessel, combined map-side.
    """
    from wakeline.operators.tracks import most_frequent

    sog = F.when(F.col("sog") < 102.3, F.col("sog"))
    stats = fixes.groupBy("mmsi").agg(
        F.count(F.lit(1)).cast("double").alias("reports"),
        F.avg(sog).alias("mean_sog"),
        F.stddev_pop(sog).alias("sd_sog"),
        F.max(sog).alias("max_sog"),
        F.avg(F.when(sog < 1.0, 1.0).when(sog.isNotNull(), 0.0)).alias("slow_share"),
        F.max(F.when(F.col("mobile_type") == "Class A", 1.0).otherwise(0.0)).alias("class_a"),
    )
    length = most_frequent(fixes, "mmsi", "length_m", F.col("length_m") > 0)
    width = most_frequent(fixes, "mmsi", "width_m", F.col("width_m") > 0)
    known = most_frequent(fixes, "mmsi", "ship_type").withColumnRenamed("ship_type", "reported_type")
    out = stats.join(length, "mmsi", "left").join(width, "mmsi", "left").join(known, "mmsi", "left")
    return out.fillna(0.0, subset=FEATURE_COLUMNS)


def ship_type_inference(behaviour: DataFrame, test_fraction: float = 0.2, seed: int = 11):
    """Learn ship type from behaviour of vessels with a known type and predict it for the others.

    Returns ``(predictions, accuracy)``: one row per vessel without an
    informative type (``predicted_type``, ``probability``), and the accuracy
    on a held-out share of the vessels with known types.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    informative = F.col("reported_type").isNotNull() & ~F.col("reported_type").isin(*UNINFORMATIVE_TYPES)
    known = behaviour.where(informative)
    unknown = behaviour.where(~informative | F.col("reported_type").isNull())
    train, test = known.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    indexer = StringIndexer(inputCol="reported_type", outputCol="label", handleInvalid="keep").fit(known)
    pipeline = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=8, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    accuracy = scored.agg(F.avg(F.when(F.col("predicted_type") == F.col("reported_type"), 1.0).otherwise(0.0)).alias("accuracy"))
    from pyspark.ml.functions import vector_to_array

    predicted = model.transform(unknown).select(
        "mmsi",
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    return predicted, accuracy
