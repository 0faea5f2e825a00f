"""Interface outages from link traps, with the errors that the device logged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The link traps by object id and by name.
LINK_TRAPS = {".1.3.6.1.6.3.1.1.5.3": "linkDown", ".1.3.6.1.6.3.1.1.5.4": "linkUp"}
#: Later than any trap: the end of outages that are still open.
NEVER = "9999-12-31 00:00:00"


def link_outages(traps: DataFrame) -> DataFrame:
    """(agent_address, if_index, down_at, up_at), one row per outage; ``up_at`` is NULL while it lasts.

    An outage begins with the first down trap while the interface is up and
    ends with the next up trap, so repeated traps change nothing. At equal
    times down comes first. Traps without address, interface or arrival time
    are left out.
    """
    kinds = F.create_map(*[F.lit(x) for pair in LINK_TRAPS.items() for x in pair])
    named = F.when(F.col("trap_oid").isNull() | (F.col("trap_oid") == ""), F.col("trap_name")).otherwise(
        F.element_at(kinds, F.col("trap_oid")))
    links = (traps.where(named.isin(*LINK_TRAPS.values()))
             .select("agent_address", F.expr("try_cast(get_json_object(varbinds, '$.ifIndex') AS bigint)").alias("if_index"),
                     (named == "linkUp").alias("is_up"), "ingestion_time")
             .dropna().distinct())
    order = Window.partitionBy("agent_address", "if_index").orderBy("ingestion_time", "is_up")
    changes = links.withColumn("was_up", F.lag("is_up", 1, True).over(order)).where("is_up <> was_up")
    return (changes.withColumn("up_at", F.lead("ingestion_time").over(order)).where("NOT is_up")
            .select("agent_address", "if_index", F.col("ingestion_time").alias("down_at"), "up_at"))


def outage_report(traps: DataFrame, logs: DataFrame, worst: int = 3) -> DataFrame:
    """:func:`link_outages` with whole seconds and the device's log messages of severity 0 to ``worst`` meanwhile.

    ``duration_seconds`` is NULL for an open outage, whose messages count up to
    the last. No outage is paired with messages: the errors before each of its
    two ends are counted, and the difference is what lies between. These counts
    run within a device's days, on which the errors of earlier days are added.
    """
    outages = link_outages(traps).withColumn("until", F.coalesce("up_at", F.lit(NEVER).cast("timestamp")))
    errors = (logs.where(F.col("severity").between(0, worst)).select(F.col("source").alias("device"), F.col("ingestion_time").alias("at"))
              .dropna().groupBy("device", "at").agg(F.count(F.lit(1)).alias("n")))
    ends = outages.select(F.col("agent_address").alias("device"), F.explode(F.array("down_at", "until")).alias("at")).distinct()
    points = errors.select("device", "at", "n", F.lit(False).alias("is_end")).unionByName(
        ends.select("device", "at", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("is_end"))).withColumn("day", F.to_date("at"))
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("device", "day").agg(F.sum("n").alias("n")).select(
        "device", "day", F.coalesce(F.sum("n").over(before("device", "day")), F.lit(0)).alias("earlier"))
    # Errors at the very time of an end are not before it.
    counted = (points.groupBy("device", "day", "at").agg(F.sum("n").alias("n"), F.max("is_end").alias("is_end"))
               .withColumn("n", F.coalesce(F.sum("n").over(before("device", "day", "at")), F.lit(0))).where("is_end")
               .join(days, ["device", "day"]).select("device", "at", (F.col("n") + F.col("earlier")).alias("n")))
    of = lambda end, name: counted.select(F.col("device").alias("agent_address"), F.col("at").alias(end), F.col("n").alias(name))
    return (outages.join(of("down_at", "errors_before"), ["agent_address", "down_at"])
            .join(of("until", "errors_at_end"), ["agent_address", "until"])
            .select("agent_address", "if_index", "down_at", "up_at",
                    F.floor((F.unix_micros("up_at") - F.unix_micros("down_at")) / 1_000_000).alias("duration_seconds"),
                    (F.col("errors_at_end") - F.col("errors_before")).alias("error_logs")))
