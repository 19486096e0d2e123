"""Judging URLs by rules and, where no rule fits, by learned path templates.

The URLs that a rule allows or blocks are labelled examples. Per host, paths
form a tree of segments; segments that vary (ids, dates, titles) become
wildcards, which turns paths into templates. Sibling templates whose blocked
share does not differ by more than chance are merged. A template is blocked
when its smoothed blocked share reaches the threshold; with few labels of its
own it follows the same template on other hosts, then what lies under the same
parents, then the overall share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.session import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host and path prefix)
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) after the first ``://``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def rule_for(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct
    of ``rule`` and ``verdict``; null if none does. A rule fits its host and
    the host's subdomains."""
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(urls: DataFrame, depth: int = 4, least_pages: int = 5) -> DataFrame:
    """``host``, ``segments``, ``template``, ``labelled`` and ``blocked`` per
    distinct path of ``urls``, whose ``blocked`` column is null if unlabelled.

    Level by level, a segment stays literal if at least ``least_pages`` pages
    under its parent have it, be it on this host or on all hosts together (so
    that a small host's ``/en`` is told from an id); all others become ``*``. Whatever lies below ``depth`` segments is
    one tail, ``**``."""
    paths = urls.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
    paths = materialize(paths.withColumn("template", F.lit("")))
    for level in range(depth):
        paths = paths.withColumn("segment", F.get("segments", F.lit(level)))
        children = materialize(paths.where("segment is not null").groupBy("host", "template", "segment").agg(F.sum("pages").alias("with_it")))

        def frequent(*parent: str) -> DataFrame:
            there = children.groupBy(*parent, "segment").agg(F.sum("with_it").alias("with_it"))
            return there.where(F.col("with_it") >= least_pages).select(*parent, "segment")

        anywhere = children.join(frequent("template"), ["template", "segment"], "left_semi").select("host", "template", "segment")
        literal = frequent("host", "template").union(anywhere).distinct().withColumn("kept", F.col("segment"))
        step = F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("kept", F.lit("*"))))
        paths = materialize(paths.join(literal, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", step)).drop("segment", "kept"))
    tail = F.when(F.size("segments") > depth, F.lit("/**")).otherwise(F.lit(""))
    return paths.withColumn("template", F.concat("template", tail))


def purity_anywhere(templates: DataFrame, prior_labels: float) -> DataFrame:
    """``template`` and ``prior``: its smoothed blocked share on all hosts.

    The prior of each path is the share under its parent, from the overall share
    down, so that a template without labels follows its nearest labelled parent."""
    parts = F.split("template", "/")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(n.alias("level"), F.array_join(F.slice(parts, 1, n), "/").alias("path")))
    under = templates.groupBy("template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).select("*", F.inline(parents))
    shares = under.groupBy("path").agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("seen_blocked"))
    steps = under.select("template", "level", "path").join(shares, "path").groupBy("template").agg(
        F.array_sort(F.collect_list(F.struct("level", "seen", "seen_blocked"))).alias("steps"))
    return steps.select("template", F.aggregate("steps", F.lit(0.5), lambda above, step: (step.seen_blocked + prior_labels * above) / (step.seen + prior_labels)).alias("prior"))


def template_purity(paths: DataFrame, prior_labels: float = 4.0, similar_z: float = 2.0) -> DataFrame:
    """``host``, ``template`` and ``purity``: the smoothed blocked share.

    A template joins its siblings (same host and parent) when its share lies
    within ``similar_z`` standard errors of theirs, and then uses their sums.
    ``prior_labels`` is the weight, in labelled pages, of the same template on
    all hosts, see ``purity_anywhere``."""
    own = paths.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    own = own.withColumn("parent", F.regexp_replace("template", "/[^/]*$", ""))
    siblings = own.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    joined = own.join(siblings, ["host", "parent"]).join(purity_anywhere(own, prior_labels), "template")
    share = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
    error = F.sqrt(share * (1 - share) / F.greatest("labelled", F.lit(1)))
    similar = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - share) <= similar_z * error)
    blocked = F.when(similar, F.col("all_blocked")).otherwise(F.col("blocked"))
    labelled = F.when(similar, F.col("all_labelled")).otherwise(F.col("labelled"))
    return joined.select("host", "template", ((blocked + prior_labels * F.col("prior")) / (labelled + prior_labels)).alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, depth: int = 4, blocked_share: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity`` of every page.

    The longest fitting rule decides; otherwise the page is blocked if its
    template's smoothed blocked share is at least ``blocked_share``. Null URLs
    and URLs without ``://`` have an empty host and path. Repeated pages each
    keep their row; other columns are ignored; an empty table gives no rows.
    ``rules`` is a short list, evaluated for every page."""
    urls = pages.select("page_id", F.translate(url_part(F.col("url"), 1), CAPITALS, SMALL).alias("host"), url_part(F.col("url"), 2).alias("path"))
    urls = urls.withColumn("ruled", rule_for(rules)).withColumn("segments", F.expr("filter(split(path, '/'), s -> s != '')"))
    urls = urls.withColumn("segments", F.when(F.size("segments") > depth, F.concat(F.slice("segments", 1, depth), F.array(F.lit("**")))).otherwise(F.col("segments")))
    urls = materialize(urls.withColumn("blocked", F.when(F.col("ruled").isNotNull(), (F.col("ruled.verdict") == "block").cast("long"))))
    paths = path_templates(urls, depth)
    judged = paths.select("host", "segments", "template").join(template_purity(paths), ["host", "template"])
    learned = F.when(F.col("purity") >= blocked_share, F.lit("block")).otherwise(F.lit("allow"))
    return urls.join(judged, ["host", "segments"]).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", learned).alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
