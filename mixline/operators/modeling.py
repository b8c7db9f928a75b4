"""Learning jobs on the order and dispatch data: site clustering, volume forecast and OTIF risk.

Each runs as distributed passes over the data: the driver only holds model
parameters whose size does not grow with the data (seven centres, per-customer
regression sums stay in Spark, a logistic model's weights).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixline.functions.joins import join_null_safe
from mixline.functions.rules import z
from mixline.operators.orders import SITE, customer_months
from mixline.workspace import cut_lineage

# Starting centres (latitude, longitude) of the seven delivery zones, clusters 0-6.
ZONE_CENTRES = (
    (-11.9, -77.0), (-12.075, -77.0), (-12.25, -77.0), (-12.05, -76.65), (-12.05, -77.35), (-12.0, -77.15),
    (-12.45, -76.9),
)


def _nearest(centres) -> Column:
    """Index of the centre with the least squared degree distance; ties go to the lower index."""
    dist = [
        F.pow(F.col("lat") - F.lit(a), 2) + F.pow(F.col("lon") - F.lit(b), 2) for a, b in centres
    ]
    best = F.least(*dist)
    out = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        out = F.when(dist[i] == best, F.lit(i)).otherwise(out)
    return out


def site_clusters(lines: DataFrame, centres=ZONE_CENTRES, max_rounds: int = 100) -> DataFrame:
    """Assign each distinct site with coordinates to one of the zones by Lloyd's iterations.

    Every round is one pass over the sites computing the new centres and the
    number of sites whose assignment changed; it stops when none changed.
    """
    points = cut_lineage(
        lines.select(*SITE).distinct()
        .where(F.col("obra_latitud").isNotNull() & F.col("obra_longitud").isNotNull())
        .withColumns({"lat": F.col("obra_latitud").cast("double"), "lon": F.col("obra_longitud").cast("double")})
    )
    current = [tuple(c) for c in centres]
    previous = None
    for _ in range(max_rounds):
        now = _nearest(current)
        changed = F.lit(True) if previous is None else (now != _nearest(previous))
        stats = (
            points.withColumn("cluster", now)
            .groupBy("cluster")
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count_if(changed).alias("moved"))
            .collect()
        )
        moved = sum(r["moved"] for r in stats)
        if previous is not None and moved == 0:
            break
        previous = current
        updated = list(current)
        for r in stats:
            updated[r["cluster"]] = (r["lat"], r["lon"])
        current = updated
    final = previous if previous is not None else current
    return points.select(*SITE, _nearest(final).cast("int").alias("cluster"))


def volume_forecast(lines: DataFrame, keep: float = 0.8) -> DataFrame:
    """Ordered volume of every customer in the month after the last one that has orders.

    It is the mean of all months since the customer's first, in which a month
    counts ``keep`` times as much as the next one.  Months without orders count
    as zero, so customers who stopped ordering fade out.  Each forecast comes
    from sums over the customer's active months: the weights of the others are
    a geometric series.
    """
    day = F.to_date(F.concat("periodo_mes", F.lit("-01")))
    months = customer_months(lines).select(
        "cust_code", "periodo_mes", (F.year(day) * 12 + F.month(day)).alias("t"), F.col("volumen_pedido_mes").cast("double").alias("v")
    )
    last = F.broadcast(months.agg(F.max("t").alias("last"), F.max("periodo_mes").alias("last_month")))  # one row
    weight = F.pow(F.lit(keep), F.col("last") - F.col("t"))
    sums = months.join(last).groupBy("cust_code").agg(
        F.max("periodo_mes").alias("ultimo_periodo"),
        F.date_format(F.add_months(F.to_date(F.concat(F.first("last_month"), F.lit("-01"))), 1), "yyyy-MM").alias("periodo_pronostico"),
        (F.first("last") - F.min("t") + 1).alias("meses_historia"),
        F.sum("v").alias("total"),
        F.sum(F.col("v") * weight).alias("weighted"),
    )
    weights = (1 - F.pow(F.lit(keep), F.col("meses_historia"))) / (1 - keep)
    return sums.select(
        "cust_code", "ultimo_periodo", "periodo_pronostico", "meses_historia",
        F.round(F.col("total") / F.col("meses_historia"), 2).alias("volumen_promedio"),
        F.round(F.col("weighted") / weights, 2).alias("volumen_pronosticado"),
    )


RISK_CATEGORICAL = ("cust_code", "de_obr", "plant_name", "producto")


def order_features(tickets: DataFrame, otif: DataFrame) -> DataFrame:
    """One row per order: customer, site, plant, main product, quantity, start hour and weekday, and the label."""
    keys = ["order_code", "order_date", "cust_code", "de_obr", "plant_name", "file_date"]
    per_order = (
        tickets.where(F.col("order_code").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("order_code", F.to_date("order_date").alias("order_date"), "cust_code", "de_obr", "plant_name",
                 "file_date")
        .agg(
            F.min("short_prod_descr").alias("producto"),
            F.sum(z("order_qty")).cast("double").alias("cantidad"),
            F.min("start_time").alias("inicio"),
        )
    )
    labelled = join_null_safe(per_order, otif.select(*keys, "is_otif"), keys)
    return labelled.select(
        *keys, "producto", "cantidad",
        F.coalesce(F.hour("inicio"), F.lit(-1)).cast("double").alias("hora"),
        F.coalesce(F.dayofweek("inicio"), F.lit(0)).cast("double").alias("dia_semana"),
        F.when(F.col("is_otif"), 0.0).otherwise(1.0).alias("label"),
    )


def otif_risk(features: DataFrame, cutoff: dt.date, hash_bits: int = 18, penalty: float = 0.01) -> DataFrame:
    """Train a logistic model on orders before ``cutoff``; score the orders from ``cutoff`` on.

    Customer, site, plant, product, start hour and weekday are hashed into a
    sparse vector of ``2 ** hash_bits`` slots, so no vocabulary of customers
    or sites is ever gathered on the driver; the logarithm of the quantity enters
    as a number.  All weights are held back alike by ``penalty``, so a customer or
    site with few orders moves its risk little.
    """
    filled = features.fillna({c: "(sin dato)" for c in RISK_CATEGORICAL}).withColumns(
        {"hora_txt": F.col("hora").cast("int").cast("string"), "dia_txt": F.col("dia_semana").cast("int").cast("string"),
         "tamano": F.log1p(F.greatest(F.col("cantidad"), F.lit(0.0)))}
    )
    train = filled.where(F.col("order_date") < F.lit(cutoff))
    test = filled.where(F.col("order_date") >= F.lit(cutoff))
    hasher = FeatureHasher(
        inputCols=[*RISK_CATEGORICAL, "hora_txt", "dia_txt"], outputCol="categorias", numFeatures=2 ** hash_bits
    )
    assembler = VectorAssembler(inputCols=["categorias", "tamano"], outputCol="features")
    model = Pipeline(stages=[hasher, assembler, LogisticRegression(maxIter=50, regParam=penalty, standardization=False)])
    scored = model.fit(train).transform(test)
    return scored.select(
        "order_code", "order_date", "cust_code", "de_obr", "plant_name", "file_date",
        F.round(vector_to_array("probability")[1], 6).alias("probabilidad_fallo_otif"),
        (F.col("label") == 1.0).alias("fallo_otif"),
    )
