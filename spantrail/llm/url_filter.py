"""URL filter: fixed rules first, then templates of paths judged by what is known of their pages.

For each host, the paths of its URLs form a tree of segments. Segments that vary freely (numbers,
ids, or siblings nearly all different) become wildcards, which turns the tree into one of templates.
Some pages are labelled good or bad. A branch whose pages are not clearly better or worse than those of the
branch above it is merged into that one; a URL is judged by the deepest branch that stands on its
own. A template is rejected when its purity, the share of good pages smoothed towards the branch
above, falls under a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spantrail.llm.tables import join_counted, read_table
from spantrail.session import materialize

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
LEAST_PURITY = 0.5
PRIOR_PAGES = 10.0
CLEARLY = 3.0             # standard errors between a branch and the one above
VARIED = 0.5              # distinct siblings for each page, from which a segment is a wildcard
LEAST_SIBLINGS = 8
VARIABLE_SEGMENT = r"^[0-9]+(\.[A-Za-z]+)?$|^(?=.*[0-9])[0-9A-Fa-f-]{8,}$|^(?=.*[0-9]).{24,}$"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for null and for text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, from the host's end up to ``?`` or ``#``; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, or null.

    A rule ``(domain, path prefix, verdict)`` fits its domain and all subdomains.
    """
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*(F.when(
        ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix),
        F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))) for domain, prefix, verdict in ordered))


def _branches(urls: DataFrame) -> DataFrame:
    """One row for each URL and depth: the branch down to there, with wildcards for ids."""
    segments = F.filter(F.split(F.col("path"), "/"), lambda s: s != "")
    shaped = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE_SEGMENT), F.lit("*")).otherwise(s))
    return (urls.withColumn("_shape", shaped)
            .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("_shape"))))
            .withColumn("parent", F.concat_ws("/", F.slice("_shape", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)))))
            .withColumn("segment", F.coalesce(F.get("_shape", F.col("depth") - 1), F.lit("")))
            .drop("_shape"))


def template_verdicts(urls: DataFrame, least_purity: float = LEAST_PURITY) -> DataFrame:
    """Judge URLs given as ``host``, ``path``, ``pages`` and of these labelled ``good`` and ``bad``.

    Returns ``host``, ``path``, ``purity`` and ``rejected`` for each distinct host and path. Without
    any labelled page everything is pure. Hosts and paths must not be null.
    """
    stats = [F.sum(c).alias(c) for c in ("pages", "good", "bad")]
    urls = urls.groupBy("host", "path").agg(*stats)
    branches = _branches(urls)
    siblings = branches.groupBy("host", "depth", "parent", "segment").agg(*stats)
    spread = siblings.groupBy("host", "depth", "parent").agg(
        F.count("*").alias("different"), F.sum("pages").alias("below"))
    free = spread.where((F.col("different") >= LEAST_SIBLINGS) & (F.col("different") > VARIED * F.col("below"))) \
        .select("host", "depth", "parent", F.lit(True).alias("free"))
    at = ["host", "depth", "parent"]
    merged = join_counted(siblings, free, at, "left").withColumn(
        "segment", F.when(F.col("free"), F.lit("*")).otherwise(F.col("segment"))).drop("free")
    nodes = materialize(merged.groupBy(*at, "segment").agg(*stats))
    overall = nodes.where("depth = 0").agg(F.sum("good"), F.sum("bad")).first()
    known = (overall[0] or 0) + (overall[1] or 0)
    base = (overall[0] or 0) / known if known else 1.0

    # A branch is held against all pages under its parent.
    above = nodes.groupBy(*at).agg(F.sum("good").alias("good_above"), F.sum("bad").alias("bad_above"))
    labelled = F.col("good") + F.col("bad")
    around = (F.col("good_above") + PRIOR_PAGES * base) / (F.col("good_above") + F.col("bad_above") + PRIOR_PAGES)
    purity = (F.col("good") + PRIOR_PAGES * F.col("around")) / (labelled + PRIOR_PAGES)
    error = F.sqrt(F.col("around") * (1 - F.col("around")) / F.greatest(labelled, F.lit(1)))
    judged = (nodes.join(above, at).withColumn("around", around).withColumn("purity", purity)
              .withColumn("own", (F.col("depth") == 0) | ((labelled > 0) & (
                  F.abs(F.col("good") / F.greatest(labelled, F.lit(1)) - F.col("around")) > CLEARLY * error)))
              .where("own").select(*at, "segment", "purity"))
    paths = join_counted(branches.select("host", "path", "depth", "parent", "segment"), free, at, "left").withColumn(
        "segment", F.when(F.col("free"), F.lit("*")).otherwise(F.col("segment"))).drop("free")
    return (paths.join(judged, [*at, "segment"]).groupBy("host", "path")
            .agg(F.max_by("purity", "depth").alias("purity"))
            .withColumn("rejected", F.col("purity") < least_purity))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL.

    A page shows the document whose number is the last one in its path, and that document's quality
    label, where it has one, marks the page as good or bad. Null URLs have an empty host and path
    and are judged like any other.
    """
    url = F.col("url")
    pages = materialize(read_table(spark, data_dir, "pages").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")))
    labels = read_table(spark, data_dir, "labels").where("quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    shown = F.expr(r"try_cast(regexp_extract(path, '([0-9]+)[^0-9]*$', 1) as bigint)")
    known = pages.select("host", "path", shown.alias("doc_id")).join(labels, "doc_id", "left")
    verdicts = template_verdicts(known.select(
        "host", "path", F.lit(1).alias("pages"), F.coalesce(F.col("quality"), F.lit(0)).alias("good"),
        F.coalesce(1 - F.col("quality"), F.lit(0)).alias("bad")))
    rule = rule_for(F.col("host"), F.col("path"))
    return (pages.join(verdicts, ["host", "path"], "left").withColumn("ruled", rule)
            .select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce(F.col("ruled.verdict"), F.when(F.col("rejected"), F.lit("block")), F.lit("allow")).alias("verdict"),
                    "purity"))
