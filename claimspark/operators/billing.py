"""Providers whose billing differs from that of their specialty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["procedure", "modifier", "price"]
LEAST_PRICES = 10  # of others for a procedure; fewer say too little about its spread
QUARTILES_APART = 1.349  # of a normal distribution, in standard deviations


def _mix_surprise(kind: str) -> Column:
    """How much unlikelier the peers' mix makes a provider's lines than its own mix does.

    Under the peers' mix this likelihood ratio is near its degrees of freedom, with a
    variance of twice as many; it is scaled to mean 0 and deviation 1 accordingly.
    """
    values = F.col(f"{kind}_values")
    peers = F.log(F.col("specialty_lines") - F.col("claim_lines") + values)
    own = F.log(F.col("claim_lines"))
    free = F.greatest(values - 1, F.lit(1))
    return (2 * (F.col(kind) + F.col("claim_lines") * (peers - own)) - free) / F.sqrt(2 * free)


def provider_billing_anomaly(current_lines: DataFrame) -> DataFrame:
    """Per provider: how far its billing stands out among its present specialty.

    Three measures compare a provider with all others of the specialty: its mix of
    procedures, its mix of first modifiers, and its allowed amount per unit for the
    same procedures.  Each is first scaled by what chance allows for its number of
    lines and then by how much the specialty's providers differ among themselves:
    ``..._score`` counts deviations from the specialty's median.  ``anomaly_score``
    is the highest of the three, ``reason`` names it, and ``rank_in_specialty``
    starts with the most unusual provider; ties share a rank.

    Missing procedures and modifiers count as a value of their own.  Lines without
    units or an allowed amount above 0 have no price, and a procedure's prices are
    compared from ``LEAST_PRICES`` others on.  A specialty's only provider
    scores 0.  Lines are summed up by provider and code before anything is compared,
    so later steps hold a row per provider and code at most.
    """
    priced = (F.col("units") > 0) & (F.col("allowed_amount") > 0) & (F.col("allowed_amount") < float("inf"))
    price = F.when(priced & F.col("cpt").isNotNull(), F.log(F.col("allowed_amount") / F.col("units")))
    who = ["specialty", "provider_id"]
    by_code = current_lines.withColumn("price", price).groupBy(*who, "cpt", "modifier_1").agg(
        F.count(F.lit(1)).alias("n"), F.count("price").alias("priced"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.col("price") ** 2), F.lit(0.0)).alias("squares"))
    none = [F.lit(0).cast("long").alias("priced"), F.lit(0.0).alias("total"), F.lit(0.0).alias("squares")]
    codes = by_code.select(*who, F.explode(F.array(
        F.struct(F.lit("procedure").alias("kind"), F.col("cpt").alias("value"), "n", "priced", "total", "squares"),
        F.struct(F.lit("modifier").alias("kind"), F.col("modifier_1").alias("value"), "n", *none))).alias("x"))
    sums = ["n", "priced", "total", "squares"]
    codes = codes.groupBy(*who, "x.kind", "x.value").agg(*(F.sum(f"x.{c}").alias(c) for c in sums))

    same = Window.partitionBy("specialty", "kind", "value")
    codes = codes.withColumns({f"all_{c}": F.sum(c).over(same) for c in sums}).withColumn(
        "first", F.col("provider_id") == F.min("provider_id").over(same))
    others = F.col("all_priced") - F.col("priced")
    usual = (F.col("all_total") - F.col("total")) / others
    variance = F.greatest((F.col("all_squares") - F.col("squares")) / others - usual**2, F.lit(1e-4))
    comparable = (F.col("priced") > 0) & (others >= LEAST_PRICES)
    surprise = F.col("n") * F.log(F.col("n") / (F.col("all_n") - F.col("n") + 1))
    is_kind = lambda kind, c: F.when(F.col("kind") == kind, c)
    providers = codes.groupBy(*who).agg(
        F.sum(is_kind("procedure", F.col("n"))).alias("claim_lines"),
        *(F.sum(is_kind(kind, surprise)).alias(kind) for kind in MEASURES[:2]),
        *(F.count_if((F.col("kind") == kind) & F.col("first")).alias(f"{kind}_first") for kind in MEASURES[:2]),
        F.sum(F.when(comparable, F.col("total") - F.col("priced") * usual)).alias("off"),
        F.sum(F.when(comparable, F.col("priced") * variance)).alias("variance"))

    peers = Window.partitionBy("specialty")  # one row per provider from here on
    providers = providers.withColumns({
        "specialty_lines": F.sum("claim_lines").over(peers),
        **{f"{kind}_values": F.sum(f"{kind}_first").over(peers) for kind in MEASURES[:2]}})
    measured = providers.select(
        *who, "claim_lines", *(_mix_surprise(kind).alias(kind) for kind in MEASURES[:2]),
        F.coalesce(F.abs("off") / F.sqrt("variance"), F.lit(0.0)).alias("price"))
    quartiles = measured.withColumns({
        f"{m}_q": F.percentile_approx(m, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).over(peers) for m in MEASURES})
    score = lambda m: (F.col(m) - F.col(f"{m}_q")[1]) / F.greatest(
        (F.col(f"{m}_q")[2] - F.col(f"{m}_q")[0]) / QUARTILES_APART, F.lit(1.0))
    scored = quartiles.select("provider_id", "specialty", "claim_lines", *(score(m).alias(f"{m}_score") for m in MEASURES))
    top = F.greatest(*(F.struct(F.col(f"{m}_score").alias("score"), F.lit(m).alias("reason")) for m in MEASURES))
    return scored.withColumn("top", top).select(
        *scored.columns, F.col("top.score").alias("anomaly_score"), "top.reason",
        F.rank().over(peers.orderBy(F.desc("top.score"))).alias("rank_in_specialty"))
