"""URL filters: fixed rules for hosts and paths, and path templates judged by labelled pages.

For pages that no rule fits, each host's paths form a tree. Level by level, segments that vary
(numbers, and values with too few labels to mean something) become wildcards, and branches whose labels
don't differ from their siblings' are merged with them. What is left are a few templates
a host, such as ``/news/*/*``. A template is rejected if too few of its labelled pages are good. Small counts lean
on the host, and small hosts on all pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.sources.store import stored


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z in lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (like ``example.org/news/``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        found = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), rule).otherwise(found)
    return found


def deviance(good: Column, bad: Column, all_good: Column, all_bad: Column) -> Column:
    """How far a branch's share of good pages is from its siblings', as a likelihood ratio: about the square of the standard errors.

    Unlike standard errors, it isn't misled by branches with few pages. It is 0 where the branch or its siblings have no labels.
    """
    part = lambda n: F.when(n > 0, n * F.log(n.cast("double"))).otherwise(0.0)
    split = lambda g, b: part(g) + part(b) - part(g + b)
    return 2 * (split(good, bad) + split(all_good - good, all_bad - bad) - split(all_good, all_bad))


def path_templates(pages: DataFrame, *, alike: float = 2.6) -> DataFrame:
    """``host``, ``path``, ``template``, and the template's ``n_good`` and ``n_bad``, one row for each address.

    ``pages`` has ``host``, ``path`` and ``good`` (null where a page has no label). A segment stays if it isn't a number
    and its share of good pages is ``alike`` standard errors from its siblings'. Among many siblings some differ by chance, so there
    the difference must be larger; how many of its parent's pages a segment holds doesn't matter.
    Segments are judged down to the deepest one that can tell good pages from bad ones.
    """
    paths = pages.groupBy("host", "path").agg(
        F.count_if(F.col("good")).alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"))
    paths = stored(paths.withColumns({"parts": F.array_remove(F.split("path", "/"), ""), "template": F.lit("")}), "paths")
    sums = [F.sum(c).alias(c) for c in ("n_good", "n_bad")]
    level, deeper = 0, F.size("parts")
    # Without good and bad pages side by side, no segment further down can differ from its siblings.
    mixed = lambda: paths.where(deeper > level).groupBy("host", "template").agg(*sums).where("n_good > 0 AND n_bad > 0")
    while not mixed().isEmpty():
        paths = paths.withColumn("part", F.get("parts", F.lit(level)))
        branches = paths.where("part IS NOT NULL").groupBy("host", "template", "part").agg(*sums)
        named = ~F.col("part").rlike(r"^\d+(\.\w+)?$") & (F.col("n_good") + F.col("n_bad") > 0)
        parents = branches.groupBy("host", "template").agg(
            *(F.sum(c).alias(f"all_{c}") for c in ("n_good", "n_bad")), F.count_if(named).alias("n_named"))
        apart = deviance(*map(F.col, ("n_good", "n_bad", "all_n_good", "all_n_bad"))) > alike**2 + 2 * F.log("n_named")
        kept = branches.join(parents, ["host", "template"]).where(named & apart).select("host", "template", "part", F.lit(True).alias("stays"))
        step = F.when(F.col("part").isNull(), "").when(F.col("stays"), F.concat(F.lit("/"), "part")).otherwise("/*")
        paths = stored(paths.join(kept, ["host", "template", "part"], "left")
                       .withColumn("template", F.concat("template", step)).drop("part", "stays"), "templates")
        level += 1
    paths = paths.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.greatest(deeper - level, F.lit(0)))))
    templates = paths.groupBy("host", "template").agg(*sums)
    return paths.select("host", "path", "template").join(templates, ["host", "template"])


def judge_urls(pages: DataFrame, *, url: str = "url", good: Column, blocked: list[str], allowed: list[str],
               least_good: float = 0.5, weight: float = 10.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides. Elsewhere a template is blocked if its share of good pages is below ``least_good``,
    where the host's share counts as ``weight`` more pages, and the share of all pages for the host. Columns of those names are
    replaced. A null url has an empty host and path; without any label all such pages are allowed.
    """
    pages = pages.drop("host", "path", "rule", "template", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*blocked, *allowed]))
    open_ = pages.where("rule IS NULL")
    templates = path_templates(open_.select("host", "path", good.alias("good")))
    counts = templates.select("host", "template", "n_good", "n_bad").distinct()
    hosts = counts.groupBy("host").agg(F.sum("n_good").alias("good"), F.sum("n_bad").alias("bad"))
    good_, bad = hosts.agg(F.sum("good"), F.sum("bad")).first()
    everywhere = ((good_ or 0) + 1) / ((good_ or 0) + (bad or 0) + 1)
    share = lambda g, b, prior: (g + weight * prior) / (g + b + weight)
    hosts = hosts.select("host", share(F.col("good"), F.col("bad"), F.lit(everywhere)).alias("prior"))
    rejected = (counts.join(hosts, "host").where(share(F.col("n_good"), F.col("n_bad"), F.col("prior")) < least_good)
                .select("host", "template", F.lit(True).alias("rejected")))
    found = templates.join(rejected, ["host", "template"], "left").select("host", "path", "template", "rejected")
    pages = pages.join(stored(found, "url-verdicts"), ["host", "path"], "left")
    verdict = F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNull() & F.col("rejected"), "block").otherwise("allow")
    return pages.withColumns({"verdict": verdict, "template": F.when(F.col("rule").isNull(), F.col("template"))}).drop("rejected")
