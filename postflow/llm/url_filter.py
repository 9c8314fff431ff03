"""Judges URLs by allow and block rules on hosts and paths.

A URL is expanded into the host suffixes and path prefixes that a rule could
name.  The first bytes of each expression's digest find candidate rules in an
equi-join; the full digest confirms them and the longest rule decides.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.sources.tables import table_path

#: Host, path prefix and verdict of the rules in force for crawled pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given in code as a table of host, path and verdict."""
    rows = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                     for h, p, v in rules))
    return spark.range(1).select(F.inline(rows))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Every row of `pages` with its url's host and path, the rule that decides and the verdict.

    A rule fits its host and all subdomains where the path starts with the
    rule's path.  The longest rule wins; of equally long ones that with the
    longer host, and of equal rules the one whose verdict sorts last, so that
    block beats allow.  A null url, or one without "://", has an empty host and
    path, fits no rule and gets the default, as do all urls without a fitting
    rule.  Rules with a null part are ignored.  Input columns named host, path,
    rule or verdict give way to the results.
    """
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    forms = rules.agg(F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(f"`{url}`").cast("string"), F.lit(""))
    judged = (pages.drop("host", "path", "rule", "verdict")
              .withColumns({"host": lower_ascii(F.regexp_extract(address, parts, 1)),
                            "path": F.regexp_extract(address, parts, 2)}))
    if not forms["labels"]:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in forms["labels"])))
    prefixes = F.array_distinct(F.array(*(F.substring("path", 1, n) for n in forms["lengths"])))
    keyed = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
                         _digest(F.concat("host", "path")).alias("digest"))
    expressions = (judged.select("host", "path").distinct()
                   .select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
                   .select("host", "path", _digest(F.concat("suffix", "prefix")).alias("sought")))
    decided = (expressions.join(keyed, F.substring("sought", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS))
               .where("sought = digest")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best"))
               .select("host", "path", "best.rule", "best.verdict"))
    return (judged.join(decided, ["host", "path"], "left")
            .select(*(judged[f"`{c}`"] for c in judged.columns), "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may enter the corpus by its URL."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).drop("url")
