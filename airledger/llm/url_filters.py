"""Judges URLs by explicit rules and by a tree of path templates, with SQL functions only.

URLs that a rule decides are labelled examples. Below each host the tree follows the path's
segments, all those below a few levels as one; a segment that holds a longer number, or that few of its
siblings' pages share, becomes a wildcard, so numbered pages fall into one template. Templates of one site whose labelled shares do not differ by more than
chance are merged, and a template is rejected if most of its labelled pages are, after smoothing.
Where a site has few labelled pages or none, the smoothing leans on the same path template on all
sites, and that one on the template above it, so labels also reach sites that no rule names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from airledger.llm.stored import saved

#: Host, path and verdict of the explicit rules.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Levels of the tree; the last one takes all segments that are left.
LEVELS = 4
#: A segment with a longer number in it varies from page to page.
_VARIABLE = r"[^/]*[0-9]{3}[^/]*"
#: A segment stays literal if at least this share of its parent's pages has it.
LITERAL_SHARE = 0.02
#: Half the number of labelled pages that what is expected of a template weighs; at first that is an even share.
PRIOR_PAGES = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lowered, and the path; both empty for a null or a URL without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    found = F.lit(None)
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judged_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row for each page: its id, host, path, the rule that decides it or null, and the verdict.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest wins.
    Without a rule the page's template decides, by labelled pages of its own, of its site or of other
    sites; one that none of them speaks for is allowed, as is a page without a host. A null URL has an
    empty host and path. Other columns of ``pages`` are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("by", _rule(F.col("host"), F.col("path"), rules))
    segments, site = F.split(F.regexp_replace("path", _VARIABLE, "*"), "/", LEVELS + 1), F.array_join(F.slice(F.split("host", r"\."), -2, 2), ".")
    # pages count once for each host and path; everything below works on these counts
    tree = rows.where("host != ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("by.verdict") == "block").cast("long")).alias("blocked"), F.count("by").alias("labelled"))
    tree = tree.select("*", site.alias("site"), segments.alias("segments"), F.col("host").alias("template"))
    for level in range(1, LEVELS + 1):
        tree = saved(tree)
        here = F.coalesce(F.get("segments", F.lit(level)), F.lit(""))
        tree = tree.withColumn("segment", F.translate(here, "/", " "))
        nodes = tree.groupBy("template", "segment").agg(F.sum("n").alias("pages"))
        parents = nodes.groupBy("template").agg(F.sum("pages").alias("all_pages"))
        kept = nodes.join(parents, "template").where(F.col("pages") >= LITERAL_SHARE * F.col("all_pages")).select("template", "segment", F.lit(True).alias("literal"))
        name = F.when(F.col("literal"), F.col("segment")).otherwise("*")
        tree = tree.join(kept, ["template", "segment"], "left").withColumn("template", F.concat("template", F.lit("/"), name)).drop("literal", "segment")
    tree = saved(tree)
    below = F.expr("substring(template, length(host) + 1)")
    leaves = saved(tree.groupBy("site", below.alias("below"), "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")))
    share = lambda b, n, expected: (F.coalesce(b, F.lit(0)) + 2 * PRIOR_PAGES * expected) / (F.coalesce(n, F.lit(0)) + 2 * PRIOR_PAGES)
    everywhere = leaves.select("below").distinct().withColumn("expected", F.lit(0.5))
    for level in range(1, LEVELS + 1):
        node = F.substring_index("below", "/", level + 1).alias("node")
        nodes = leaves.where("labelled > 0").groupBy(node).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
        everywhere = everywhere.select("*", node).join(nodes, "node", "left").select("below", share(F.col("b"), F.col("n"), F.col("expected")).alias("expected"))
    merged = leaves.groupBy("site", "below").agg(F.sum("blocked").alias("site_blocked"), F.sum("labelled").alias("site_labelled"))
    pooled = share(F.col("site_blocked"), F.col("site_labelled"), F.col("expected"))
    own = share(F.col("blocked"), F.col("labelled"), F.col("expected"))
    alike = F.abs(own - pooled) <= 2 * F.sqrt(pooled * (1 - pooled) / (F.col("labelled") + 2 * PRIOR_PAGES))
    rejected = leaves.join(merged.join(everywhere, "below"), ["site", "below"]).where(F.when(alike, pooled).otherwise(own) > 0.5).select("template", F.lit(True).alias("rejected"))
    paths = tree.join(rejected, "template").select("host", "path", "rejected")
    verdict = F.coalesce("by.verdict", F.when(F.col("rejected"), "block").otherwise("allow"))
    return rows.join(paths, ["host", "path"], "left").select("page_id", "host", "path", F.col("by.rule").alias("rule"), verdict.alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judged_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
