"""Allow and block rules for page addresses.

A rule names a host and the start of a path, and holds for that host and its
subdomains. Each address is probed under every host suffix and path start that
the rules use. A blocked Bloom filter, in which all bits of an entry lie in
one 64-bit word, lets only possible rules through to an exact join.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

#: host, start of the path, verdict
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: The filter's largest size, 64 MB. A longer list only lets more addresses through to the exact join.
MOST_WORDS = 1 << 23
BITS = 4


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(entry: Column, words: int) -> Column:
    return F.pmod(entry, F.lit(words)).cast("long")


def _mask(entry: Column) -> Column:
    places = [F.shiftrightunsigned(entry, 40 + 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def blocked_bloom_filter(entries: DataFrame) -> np.ndarray:
    """The filter over column ``entry`` (64-bit hashes): one 64-bit word for each eight entries or so."""
    words = int(min(MOST_WORDS, max(64, entries.count() // 4)))
    filled = entries.groupBy(_word(F.col("entry"), words).alias("word")).agg(F.bit_or(_mask(F.col("entry"))).alias("bits"))
    table = np.zeros(words, dtype=np.int64)
    rows = filled.toPandas()
    table[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return table


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest rule that fits
    decides (of equally long ones that of the longer host; of two verdicts for
    one rule the greater word, so block before allow); without a rule ``rule``
    is null and the verdict is ``otherwise``. A null address, or one without
    ``://``, has an empty host and path and fits no rule. Repeated rows are
    each judged. Rules with a null part or an empty host are ignored, and an
    empty rule table leaves every page to ``otherwise``.
    """
    listed = (
        rules.where("host != '' and path is not null and verdict is not null")
        .groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("rule_verdict"))
    )
    shapes = listed.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("start")).distinct().collect()
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shapes:
        return parsed.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    bloom = pages.sparkSession.sparkContext.broadcast(blocked_bloom_filter(listed.select(F.xxhash64("rule_host", "rule_path").alias("entry"))))

    @F.pandas_udf("boolean")
    def may_be_listed(word: pd.Series, mask: pd.Series) -> pd.Series:
        bits = mask.to_numpy()
        return pd.Series((bloom.value[word.to_numpy()] & bits) == bits)

    # rules use few shapes: numbers of host labels and lengths of path starts
    shape = F.explode(F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["start"]).alias("start")) for s in shapes]))
    labels = F.split("host", r"\.")
    probes = (
        parsed.select("host", "path").where("host != ''").distinct()
        .select("host", "path", shape.alias("s"))
        .where((F.size(labels) >= F.col("s.labels")) & (F.length("path") >= F.col("s.start")))
        .select(
            "host", "path",
            F.array_join(F.slice(labels, -F.col("s.labels"), F.col("s.labels")), ".").alias("rule_host"),
            F.substring(F.col("path"), F.lit(1), F.col("s.start")).alias("rule_path"),
        )
        .withColumn("entry", F.xxhash64("rule_host", "rule_path"))
        .where(may_be_listed(_word(F.col("entry"), len(bloom.value)), _mask(F.col("entry"))))
    )
    size = F.length("rule_host") + F.length("rule_path")
    found = (
        probes.join(listed, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(size.alias("size"), F.length("rule_host").alias("h"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    )
    return parsed.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of ``RULES`` on every address of the ``pages`` table."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
