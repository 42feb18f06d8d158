"""Judge web addresses: by rules where one fits, by a classifier on their spelling elsewhere.

The rules also supply the labelled addresses that the classifier, gradient-boosted trees, learns from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = ["length", "host_length", "host_labels", "depth", "digit_share", "hyphens", "entropy", "parameters", "ending_rate", "path_rate"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PARTS, 1), UPPER, UPPER.lower()), F.regexp_extract(url, PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. ``net/es/`` fits host net, its subdomains, and paths from /es/."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _spelling(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.char_length(url), F.lit(1))
    used = lambda c: F.regexp_count(url, F.concat(F.lit(r"\Q"), c, F.lit(r"\E"))) / size
    letters = F.array_distinct(F.split(url, ""))
    bits = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda t, c: t - used(c) * F.log2(F.greatest(used(c), F.lit(1e-9))))
    return df.withColumns({
        "length": F.char_length(url).cast("double"), "host_length": F.char_length("host").cast("double"),
        "host_labels": F.regexp_count("host", F.lit(r"\.")).cast("double"), "depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / size, "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "entropy": bits, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "ending": F.substring_index("host", ".", -1), "top": F.regexp_extract("path", "^/[^/]*/?", 0)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url: str = "url", sample: int = 20_000) -> DataFrame:
    """Columns id, host, path, rule, verdict (allow or block) and by_rule for every row.

    Trees learn from at most ``sample`` addresses that a rule fits, chosen by hash: their length, depth, digits,
    entropy and parameters, and how often rules block addresses with the same host ending or first folder, counted
    over all rows. If no rule fits any address, everything without a rule is allowed; if all labels are equal,
    that label holds. Null addresses have an empty host and path and are judged by the classifier.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url")).withColumns({"host": host, "path": path})
    rows = _spelling(rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)))
    rows = materialize(rows.withColumn("blocked", F.when(F.col("fit").isNotNull(), (F.col("fit.verdict") == "block").cast("double"))), "url_features")
    for key in ("ending", "top"):
        name = "ending_rate" if key == "ending" else "path_rate"
        rate = rows.groupBy(key).agg(((F.coalesce(F.sum("blocked"), F.lit(0.0)) + 1) / (F.count("blocked") + 2)).alias(name))
        rows = rows.join(rate, key)
    known = materialize(rows.where("blocked is not null").orderBy(F.xxhash64("url"), "id").limit(sample).select("blocked", *FEATURES), "url_labels")
    kinds = [r.blocked for r in known.select("blocked").distinct().collect()]
    if len(kinds) == 2:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, seed=1).fit(assemble.transform(known))
        rows = trees.transform(assemble.transform(rows))
    else:
        rows = rows.withColumn("prediction", F.lit(kinds[0] if kinds else 0.0))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return rows.select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", learned).alias("verdict"), F.col("fit").isNotNull().alias("by_rule"))
