"""Allow and block rules for urls, by a sorted sweep over reversed-host keys.

A rule names a host and the start of a path and fits the host's subdomains,
too. The canonical key of a url is its reversed host followed by its path, so
each rule is an interval of keys. Since a rule with a path also fits
subdomains, a url is looked up under each of its parent hosts that has rules.
Keys and rules are sorted together, and one pass keeps the stack of the rules
whose intervals are open; the top of the stack is the longest rule that fits.

Equal urls are looked up once. The keys of a host are dealt over several
slices by its share of all keys, and the host's rules are repeated for each
slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators.joins import sized_broadcast
from workledger.sources.storage import checkpointed

DEFAULT_VERDICT = "allow"
#: Host, start of the path, verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of ``url``, both empty without ``://`` (replaced if present)."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(ascii_lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over rules and lookups sorted by key, rules first: the longest open rule of each lookup."""
    group, open_rules = None, []
    for batch in batches:
        out = []
        columns = [batch.column(c).to_pylist() for c in ("key_host", "slice", "key_path", "verdict", "host", "path")]
        for key_host, part, key_path, verdict, host, path in zip(*columns):
            if (key_host, part) != group:
                group, open_rules = (key_host, part), []
            while open_rules and not key_path.startswith(open_rules[-1][0]):
                open_rules.pop()  # its interval ends before this key
            if verdict is not None:
                open_rules.append((key_path, verdict))
            elif open_rules:
                out.append((host, path, key_host, *open_rules[-1]))
        names = ["host", "path", "rule_host", "rule_path", "verdict"]
        values = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], names)


def judge_urls(pages: DataFrame, rules: DataFrame, *, default_verdict: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest ``rule`` that fits and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; of rules for the same
    host and path a blocking one counts. A url that no rule fits has a null
    ``rule`` and the default verdict. Columns of these names are replaced.
    """
    own_key = F.concat_ws("/", F.reverse(F.split("host", r"\.")))
    pages = with_address(pages)
    rules = checkpointed(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    hosts = rules.select(own_key.alias("key_host")).distinct()
    labels = F.split("host", r"\.")
    # A parent host for each label, such as com and com/example; a host holds no slash.
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws("/", F.slice(F.reverse(labels), F.lit(1), n)))
    lookups = pages.select("host", "path").distinct().withColumn("key_host", F.explode(parents))
    lookups = checkpointed(lookups.join(sized_broadcast(hosts), "key_host", "left_semi"))
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1_000, lookups.count() // (4 * partitions))
    slices = lookups.groupBy("key_host").agg(F.ceil(F.count("*") / share).alias("slices"))
    slices = sized_broadcast(slices, materialize=True)
    dealt = lookups.join(slices, "key_host").select(
        "key_host",
        F.pmod(F.xxhash64("host", "path"), F.col("slices")).alias("slice"),
        F.col("path").alias("key_path"),
        F.lit(None).cast("string").alias("verdict"),
        "host",
        "path",
    )
    repeated = rules.withColumn("key_host", own_key).join(slices, "key_host").select(
        "key_host",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
        F.col("path").alias("key_path"),
        "verdict",
        "host",
        "path",
    )
    keyed = dealt.unionByName(repeated).repartition("key_host", "slice")
    ordered = keyed.sortWithinPartitions("key_host", "slice", "key_path", F.col("verdict").isNull())
    found = ordered.mapInArrow(_sweep, "host string, path string, rule_host string, rule_path string, verdict string")
    name = F.concat(F.concat_ws(".", F.reverse(F.split("rule_host", "/"))), "rule_path")
    longest = found.groupBy("host", "path").agg(
        F.max(F.struct(F.length(name).alias("length"), name.alias("rule"), "verdict")).alias("__best")
    )
    judged = pages.drop("rule", "verdict").join(longest, ["host", "path"], "left")
    verdict = F.coalesce(F.col("__best.verdict"), F.lit(default_verdict))
    return judged.withColumns({"rule": F.col("__best.rule"), "verdict": verdict}).drop("__best")


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
