"""Allows or blocks URLs by host and path rules, with a sort-merge range join.

A host is turned around label by label (``www.example.com`` becomes
``com.example.www.``), so a rule's host and all its subdomains form one interval of
sorted keys. Such intervals are nested or apart, never crossing. Rules and hosts are
sorted together; a sweep over them keeps the stack of rules whose intervals are open.
The stack at any host is that of the last rule before it, less what has closed.

The sweep runs in ranges of keys at once: each range starts from the last rule of the
ranges before it. Only distinct hosts are swept, so a host with very many pages costs
no more than any other. Paths are compared when the stack is joined back to the URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.plans.inputs import reliable_checkpoint

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: F.Column) -> F.Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: F.Column) -> F.Column:
    """The host's labels from last to first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """(key, stack): for each host that rules name, its rules and those of the domains above it."""
    host = F.translate("host", _UPPER, _LOWER)
    own = rules.where("host is not null and path is not null and action is not null").select(
        host_key(host).alias("key"),
        F.struct(F.length(F.concat(host, "path")).alias("length"), F.concat(host, "path").alias("name"), "action",
                 "path", host_key(host).alias("key")).alias("rule"))
    labels = F.split("key", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    return (own.select("key").distinct().select("key", F.explode(above).alias("above"))
            .join(own.select(F.col("key").alias("above"), "rule"), "above")
            .groupBy("key").agg(F.collect_set("rule").alias("stack")))


def rules_by_host(spark: SparkSession, hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack): the rules whose host is the given one or a domain above it, for hosts with any."""
    stacks = reliable_checkpoint(spark, _rule_stacks(rules))
    events = hosts.select("host", host_key(F.col("host")).alias("key"), F.lit(None).cast("string").alias("opens")).unionByName(
        stacks.select(F.lit(None).cast("string").alias("host"), "key", F.col("key").alias("opens")))
    # Stored, so that a row keeps its range if a task is run again.
    swept = reliable_checkpoint(spark, events.repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    ranges = swept.groupBy("range").agg(F.max("opens").alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = reliable_checkpoint(spark, ranges.select("range", F.max("last").over(earlier).alias("carried")))
    # Keys rise along the sweep, so the largest rule key so far is the one opened last.
    opened = F.max("opens").over(Window.partitionBy("range").orderBy("key"))
    last = (swept.withColumn("opened", opened).where("host is not null").join(carried, "range")
            .select("host", F.col("key").alias("host_key"), F.coalesce("opened", "carried").alias("key")))
    still_open = F.filter("stack", lambda r: F.col("host_key").startswith(r["key"]))
    return last.join(stacks, "key").select("host", still_open.alias("stack")).where(F.size("stack") > 0)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow",
               url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that decides, else null)
    and ``verdict`` (its action, else ``default``).

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all subdomains of
    it where the URL's path starts with the rule's path. The longest fitting rule decides; of
    equal ones with different actions, the last by name. Rules with a null are left out.
    A null URL, or one without ``://``, has an empty host and path.
    """
    kept = [c for c in (pages.columns if keep is None else keep) if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    stacks = reliable_checkpoint(spark, rules_by_host(spark, pages.select(url_host(F.col(url)).alias("host")).distinct(), rules)
                                 .withColumnRenamed("host", "__host"))
    fitting = F.filter("stack", lambda r: F.col("path").startswith(r["path"]))
    decides = F.array_max(F.transform(fitting, lambda r: F.struct(r["length"].alias("length"), r["name"].alias("name"),
                                                                  r["action"].alias("action"))))
    return (parsed.join(stacks, F.col("host") == F.col("__host"), "left").withColumn("__by", decides)
            .select(*kept, "host", "path", F.col("__by.name").alias("rule"),
                    F.coalesce("__by.action", F.lit(default)).alias("verdict")))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(host, path, action) rows as a table, without Python on the executors."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(
        F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(a).alias("action")) for h, p, a in rules])))
