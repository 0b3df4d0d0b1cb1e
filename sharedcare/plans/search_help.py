"""Help for searches that find nothing: the specialty that was probably meant, and specialists outside the area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.functions import clean_search, trim_ws, zip5
from sharedcare.operators.graph import both_directions
from sharedcare.operators.ranking import top_k
from sharedcare.plans.common import graph_of_year, inputs, stored_graph
from sharedcare.plans.request_batches import requests_of_view
from sharedcare.session import stored_table


def _segment(text: Column, length: Column, i: int, parts: int, shift: Column | None = None) -> Column:
    """Part ``i`` of a text of the given length that is cut into ``parts``, looked up ``shift`` characters further on."""
    start, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
    return F.substring(text, (start + 1 + (F.lit(0) if shift is None else shift)).cast("int"), (end - start).cast("int"))


def nearest_names(asked: DataFrame, names: DataFrame, most: int = 3) -> DataFrame:
    """``(asked, name, distance)`` for all names within ``most`` edits of what was asked; case costs nothing.

    A name is cut into ``most + 1`` parts.  That many edits leave one part
    unchanged and move it by no more than ``most`` characters, so the parts are
    an index: only texts that share one are compared (Li et al. 2011).
    ``asked`` and ``names`` are distinct texts in a column of that name.
    """
    parts = most + 1
    size = F.length("low")
    known = names.select("name", F.lower("name").alias("low"))
    index = known.select("name", F.col("low").alias("name_low"), F.inline(F.array(*(
        F.struct(size.alias("size"), F.lit(i).alias("part"), _segment(F.col("low"), size, i, parts).alias("piece")) for i in range(parts)
    ))))
    sizes = F.sequence(F.greatest(size - most, F.lit(1)), size + most)
    texts = asked.select("asked", F.lower("asked").alias("low")).withColumn("size", F.explode(sizes))
    texts = texts.withColumn("shift", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    probes = texts.select("asked", "low", "size", F.inline(F.array(*(
        F.struct(F.lit(i).alias("part"), (F.floor(F.col("size") * i / parts) + F.col("shift")).alias("at"), _segment(F.col("low"), F.col("size"), i, parts, F.col("shift")).alias("piece"))
        for i in range(parts)
    )))).where("at >= 0").select("asked", "low", "size", "part", "piece").distinct()
    near = probes.join(index, ["size", "part", "piece"]).select("asked", "low", "name", "name_low").distinct()
    return near.withColumn("distance", F.levenshtein("low", "name_low")).where(F.col("distance") <= most).select("asked", "name", "distance")


def specialty_names(vertices: DataFrame) -> DataFrame:
    """``(name, vertices)``: specialties that differ in case are one, spelled as most of their vertices spell it."""
    spelled = vertices.select(trim_ws("specialty").alias("name")).where("name != ''").groupBy("name").agg(F.count("*").alias("n"))
    usual = F.min(F.struct(-F.col("n"), "name")).alias("usual")
    return spelled.groupBy(F.lower("name")).agg(usual, F.sum("n").alias("vertices")).select("usual.name", "vertices")


def misspelled_searches(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """For every searched text that names no specialty, how often it was searched and which specialty was probably meant."""
    names = stored_table(specialty_names(graph_of_year(spark, data_dir).vertices), "specialty-names")
    keys = inputs(spark, data_dir).requests().select(clean_search("search").alias("asked")).where("asked != ''")
    keys = keys.groupBy("asked").agg(F.count("*").alias("requests")).join(names.select(F.col("name").alias("asked")), "asked", "left_anti")
    keys = stored_table(keys, "unknown-searches")
    near = nearest_names(keys.select("asked"), names, most).join(names, "name")
    best = near.groupBy("asked").agg(F.min(F.struct("distance", -F.col("vertices"), "name")).alias("best"))
    return keys.join(best, "asked", "left").select(F.col("asked").alias("search_key"), "requests", F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))


def unserved_area_searches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For searches without a specialist in their area, those elsewhere who share most patients with the area's providers.

    Answers are computed once per searched area and then given to its requests.
    """
    g = stored_graph(spark, data_dir)
    asked = requests_of_view(spark, data_dir, None).select("request_id", "specialty", zip5(trim_ws("zip_code")).alias("zip_code"))
    asked = asked.where("specialty != '' and zip_code != ''")
    area = ["specialty", "zip_code"]
    unserved = stored_table(asked.select(*area).distinct().join(g.vertices.select(*area), area, "left_anti"), "unserved-areas")
    ends = g.edges.select("patient_count", both_directions("src", "dst", "local", "npi"))
    here = g.vertices.select(F.col("npi").alias("local"), "zip_code").join(unserved.select("zip_code").distinct(), "zip_code", "left_semi")
    there = g.vertices.select("npi", "specialty").join(unserved.select("specialty").distinct(), "specialty", "left_semi")
    shared = ends.join(here, "local").join(there, "npi").join(unserved, area, "left_semi").groupBy(*area, "npi", "local").agg(F.sum("patient_count").alias("patients"))
    shared = shared.groupBy(*area, "npi").agg(F.coalesce(F.sum("patients"), F.lit(0)).alias("patients"), F.count("*").alias("local_partners"))
    best = top_k(shared, [F.desc("patients"), F.asc("npi")], k, by=area)
    return asked.join(best, area).select("request_id", "rank", "npi", "patients", "local_partners")
