"""Patterns behind device log messages, to see which kinds are new, rare or surging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def message_pattern(message: str) -> Column:
    """The words of a message that hold no digit, each at its first place only.

    Messages that differ only in numbers, addresses, spacing or the length of a
    list share a pattern.
    """
    words = F.filter(F.split(message, "[ \t\r\n]+"), lambda w: (w != "") & ~w.rlike("[0-9]"))
    return F.array_join(F.array_distinct(words), " ")


def log_patterns(logs: DataFrame) -> DataFrame:
    """One row per pattern: messages, devices, worst severity, first and last arrival, and hours with a burst.

    In a burst hour the pattern has more messages than the mean and two sample
    standard deviations of its hourly counts, over all hours that ``logs``
    cover. NULL messages have no pattern. Messages without a device or an
    arrival time count, but for no device and no hour.

    Messages are parsed once and counted by hour and by device before they meet
    at their pattern.
    """
    hour_number = lambda at: F.floor(F.unix_seconds(at) / 3600)
    hours = logs.agg((hour_number(F.max("ingestion_time")) - hour_number(F.min("ingestion_time")) + 1).cast("double")).scalar()
    parsed = logs.where("message IS NOT NULL").select(
        message_pattern("message").alias("pattern"), F.date_trunc("hour", "ingestion_time").alias("hour"),
        F.col("source").alias("device"), "severity", "ingestion_time")
    counts = parsed.groupingSets([["pattern", "hour"], ["pattern", "device"]], "pattern", "hour", "device").agg(
        (F.grouping("hour") == 0).alias("by_hour"), F.count(F.lit(1)).alias("n"), F.min("severity").alias("severity"),
        F.min("ingestion_time").alias("first"), F.max("ingestion_time").alias("last"))
    of_hour = F.when(F.col("hour").isNotNull(), F.col("n")).cast("double")
    whole = Window.partitionBy("pattern")
    # n > mean + 2 * deviation, multiplied out so that whole numbers are compared.
    above = F.col("n") * F.col("hours") - F.col("total")
    spread = F.col("hours") * F.col("squares") - F.col("total") * F.col("total")
    burst = F.col("hour").isNotNull() & (above > 0) & (above * above * (F.col("hours") - 1) > 4 * F.col("hours") * spread)
    return (counts.withColumns({"hours": hours, "total": F.sum(of_hour).over(whole), "squares": F.sum(of_hour * of_hour).over(whole)})
            .groupBy("pattern").agg(
                F.sum(F.when(F.col("by_hour"), F.col("n"))).alias("messages"), F.count("device").alias("devices"),
                F.min("severity").alias("worst_severity"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                F.count_if(burst).alias("burst_hours")))


LOG_PATTERNS_SQL = """
WITH parsed AS (
  SELECT (SELECT COALESCE(string_agg(word, ' ' ORDER BY place), '')
          FROM (SELECT word, MIN(place) AS place
                FROM (SELECT unnest(words) AS word, generate_subscripts(words, 1) AS place
                      FROM (SELECT string_split_regex(message, '[ \\t\\r\\n]+') AS words))
                WHERE word <> '' AND NOT regexp_matches(word, '[0-9]') GROUP BY word)) AS pattern, *
  FROM event_logs WHERE message IS NOT NULL),
span AS (SELECT date_diff('hour', date_trunc('hour', MIN(ingestion_time)), date_trunc('hour', MAX(ingestion_time))) + 1 AS hours
         FROM event_logs),
hourly AS (SELECT pattern, COUNT(*) AS n FROM parsed WHERE ingestion_time IS NOT NULL
           GROUP BY pattern, date_trunc('hour', ingestion_time)),
limits AS (SELECT pattern, SUM(n) / hours + 2 * sqrt((SUM(n * n) - SUM(n) * SUM(n) / hours) / (hours - 1)) AS most
           FROM hourly, span GROUP BY pattern, hours),
bursts AS (SELECT pattern, COUNT(*) AS burst_hours FROM hourly JOIN limits USING (pattern) WHERE n > most GROUP BY pattern)
SELECT pattern, COUNT(*) AS messages, COUNT(DISTINCT source) AS devices, MIN(severity) AS worst_severity,
       MIN(ingestion_time) AS first_seen, MAX(ingestion_time) AS last_seen, COALESCE(ANY_VALUE(burst_hours), 0) AS burst_hours
FROM parsed LEFT JOIN bursts USING (pattern)
GROUP BY pattern
"""
