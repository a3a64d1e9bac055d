"""Accepting or blocking pages by their address.

Stated rules come first.  Where none fits, the verdict is learned from pages
that carry a label.  Per host, addresses form a tree of path segments:

* numbers in a segment become ``#``, and a segment value that is rare among
  its siblings (a title, a name) becomes the wildcard ``*``;
* branches that differ in one segment only, and whose share of good pages
  does not differ beyond chance, are merged;
* a template is blocked if its share of good labels, smoothed towards the
  share of all labels, is low.

Everything is decided on counts per template, so a host with a third of all
pages is as much work as its templates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.columns import fresh

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.org/en/``) that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _replace(template: Column, at: int, value: Column) -> Column:
    return F.transform(template, lambda segment, i: F.when(i == at, value).otherwise(segment))


def path_templates(shapes: DataFrame, rare_share: float = 0.05, z: float = 1.96) -> DataFrame:
    """``shapes`` (``host``, ``shape``, ``pages``, ``labelled``, ``good``) plus their ``template``."""
    depth = shapes.agg(F.max(F.size("shape"))).first()[0] or 0
    state, shorter = shapes.withColumn("template", F.col("shape")), []
    for at in range(depth):  # from the root down: rare segment values become wildcards
        shorter.append(state.filter(F.size("template") < at))  # set aside until the way up
        state = state.filter(F.size("template") >= at)
        node = [F.col("host"), F.slice("template", 1, at).alias("above")]
        value = F.try_element_at("template", F.lit(at + 1))
        values = state.groupBy(*node, value.alias("value")).agg(F.sum("pages").alias("n"))
        totals = values.groupBy("host", "above").agg(F.sum("n").alias("total"))
        rare = values.join(totals, ["host", "above"]).filter(F.col("n") < rare_share * F.col("total")).select("host", "above", "value")
        marked = state.withColumns({"above": node[1], "value": value}).join(rare.withColumn("rare", F.lit(True)), ["host", "above", "value"], "left")
        state = marked.withColumn("template", F.when(F.col("rare"), _replace(F.col("template"), at, F.lit("*"))).otherwise(F.col("template")))
        state = state.drop("above", "value", "rare").checkpoint()
    for at in reversed(range(depth)):  # from the leaves up: branches with like labels are merged
        branches = state.groupBy("host", "template").agg(F.sum("labelled").alias("m"), F.sum("good").alias("g"))
        branches = branches.filter(F.size("template") > at).withColumn("others", _replace(F.col("template"), at, F.lit("*")))
        nodes = branches.groupBy("host", "others").agg(F.sum("m").alias("all_m"), F.sum("g").alias("all_g"), F.count("*").alias("n"))
        share = F.col("all_g") / F.greatest("all_m", F.lit(1))
        chance = z * F.sqrt(share * (1 - share) * F.col("m"))
        alike = branches.join(nodes, ["host", "others"]).filter((F.col("n") > 1) & (F.abs(F.col("g") - share * F.col("m")) <= chance))
        state = state.join(alike.select("host", "template", "others"), ["host", "template"], "left")
        state = state.withColumn("template", F.coalesce("others", "template")).drop("others").checkpoint()
        state = state.unionByName(shorter.pop())
    return state


def judge_urls(
    pages: DataFrame,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
    min_purity: float = 0.5,
    prior_labels: float = 10,
    url_col: str = "url",
    good_col: str = "good",
) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    ``good_col`` is true or false for labelled pages and null for the rest.
    ``verdict`` is ``allow`` or ``block``, by the rule if one fits.  Without any
    labels everything else is allowed.  Null and malformed addresses have an
    empty host and path and are judged together; repeated rows count as often
    as they occur; columns with the names of the new ones are replaced.
    """
    new = ["host", "path", "rule", "template", "purity", "verdict"]
    pages = pages.drop(*new)
    host, path = host_and_path(url_col)
    marked = pages.withColumns({"host": host, "path": path})
    marked = marked.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    segments = F.split(F.regexp_replace(F.regexp_replace("path", "^/", ""), "[0-9]+", "#"), "/")
    shape = fresh(marked, "shape")
    marked = marked.withColumn(shape, segments)
    good = F.col(good_col)
    shapes = marked.groupBy("host", F.col(shape).alias("shape")).agg(
        F.count("*").alias("pages"), F.count(good).alias("labelled"), F.count_if(good).alias("good")
    ).checkpoint()
    templates = path_templates(shapes)
    by_template = templates.groupBy("host", "template").agg(F.sum("labelled").alias("m"), F.sum("good").alias("g"))
    totals = by_template.agg(F.sum("m"), F.sum("g")).first()
    prior = totals[1] / totals[0] if totals[0] else 1.0
    purity = by_template.select(
        "host", "template", ((F.col("g") + prior_labels * prior) / (F.col("m") + prior_labels)).alias("purity")
    )
    known = templates.select("host", F.col("shape").alias(shape), "template").join(purity, ["host", "template"])
    learned = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
    return (
        marked.join(known, ["host", shape])
        .withColumn("template", F.concat("host", F.lit("/"), F.array_join("template", "/")))
        .withColumn("verdict", F.coalesce(by_rule, learned))
        .select(*pages.columns, *new)
    )
