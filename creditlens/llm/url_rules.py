"""Allow and block rules for URLs, matched by a sorted sweep.

A rule names a host and the start of a path and covers that host, its subdomains and every
longer path.  With the host written from its last label to its first ("com.example/en/"), the
URLs under a rule form one interval of the sorted keys, and intervals of different rules are
nested or apart.  Rules and URLs are sorted together.  The sweep carries the stack of rules open
at the last rule it has passed; a URL takes the innermost one that still covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.text import lower_ascii

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _with_open_rules(rules: DataFrame) -> DataFrame:
    """Rules as (host_key, path, open): the rules open at this one, itself included."""
    keyed = rules.select(
        _reversed_host(F.split("host", r"\.")).alias("host_key"),
        "path",
        F.struct(
            (F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"), "path", "verdict",
        ).alias("outer"),
    )
    starts = F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    return (
        keyed.select("host_key", F.col("path").alias("inner_path")).distinct()
        .withColumnRenamed("inner_path", "path").withColumn("start", F.explode(starts))
        .join(keyed.select("host_key", F.col("path").alias("start"), "outer"), ["host_key", "start"])
        .groupBy("host_key", "path").agg(F.collect_set("outer").alias("open"))
    )


#: Hosts with rules are joined by broadcast up to this many, and by a shuffle beyond.
MOST_BROADCAST_HOSTS = 100_000


def match_url_rules(urls: DataFrame, rules: DataFrame, keys: list[str], url: str = "url", sweep_rows: int = 1_000_000) -> DataFrame:
    """For each row of ``urls``: ``keys``, ``url``, ``host``, ``path`` and the longest fitting rule.

    ``rules`` has ``host``, ``path`` (empty or starting with ``/``) and ``verdict``.  ``rule`` and
    ``verdict`` are null where none fits.  The longest rule wins; of equally long ones, the one
    with the longer host, then the greater text, then the greater verdict.  Repeated rows come
    back as often as they went in.

    A URL is looked up once for each of its domains that has rules, so hosts of very many labels cost
    no more than others.  The URLs of one domain are dealt over as many sweeps as their number asks
    for, each with a copy of that domain's rules: at most ``sweep_rows`` URLs on average, and no more
    than a quarter of an even share of a shuffle partition.
    """
    rows = urls.select(*keys, F.col(url).alias("url")).select(
        *keys, "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    stacks = _with_open_rules(rules)
    n_hosts, depth = stacks.agg(F.count_distinct("host_key"), F.max(F.size(F.split("host_key", r"\.")))).first()
    labels = F.reverse(F.split("host", r"\."))
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth or 1))), lambda n: F.array_join(F.slice(labels, 1, n), ".")
    )
    partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_sweep = max(1, min(sweep_rows, urls.count() // (4 * partitions)))
    ruled = stacks.select("host_key").distinct()
    sweeps = (
        rows.select(F.explode(domains).alias("host_key"))
        .join(F.broadcast(ruled) if n_hosts <= MOST_BROADCAST_HOSTS else ruled, "host_key")
        .groupBy("host_key").agg(F.ceil(F.count(F.lit(1)) / per_sweep).alias("sweeps"))
    )
    spread = F.xxhash64(*keys, "url")
    # The first lookup of a URL stays even without rules, to keep the row; it needs no sweep with others.
    lookups = (
        rows.select("*", F.posexplode(domains).alias("nth", "host_key"))
        .join(F.broadcast(sweeps) if n_hosts <= MOST_BROADCAST_HOSTS else sweeps, "host_key", "left")
        .where(F.col("sweeps").isNotNull() | (F.col("nth") == 0))
        .withColumn("salt", F.coalesce(F.pmod(spread, F.col("sweeps")), spread)).drop("sweeps")
    )
    dealt = stacks.join(sweeps, "host_key").withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1))).drop("sweeps")
    sweep = (
        Window.partitionBy("host_key", "salt").orderBy("path", F.col("nth").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = (
        lookups.unionByName(dealt, allowMissingColumns=True)
        .withColumn("open", F.last("open", ignorenulls=True).over(sweep))
        .where(F.col("nth").isNotNull())
    )
    fitting = F.array_max(F.filter("open", lambda r: F.col("path").startswith(r["path"])))
    return (
        swept.groupBy(*keys, "url", "host", "path")
        .agg(F.max(fitting).alias("best"), F.count_if(F.col("nth") == 0).cast("int").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*keys, "url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
