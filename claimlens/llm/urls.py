"""Allowing and blocking page addresses by host and path rules, and by mined word combinations.

Written rules name a host and a path start and fit the host with all its
subdomains; the longest that fits decides.  Pages that no rule fits are judged
by association rules: FP-growth finds combinations of address words that
labelled pages with bad content share, and a combination blocks when enough pages
hold it (support) and enough of them are bad (confidence).  A page is matched
through an index from each combination's rarest word.

Defined results: a null address or one without ``://`` has an empty host and
path, fits no rule and is allowed, as is every page without a blocking
combination.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BAD = "#bad"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule (``host/path``) that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def address_words(url: Column) -> Column:
    """Distinct words of host, path and query names, each marked with where it stands; numbers are left out."""
    def words(text: Column, mark: str) -> Column:
        found = F.regexp_extract_all(F.coalesce(F.lower(text), F.lit("")), F.lit(r"(\p{L}+)"), F.lit(1))
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))

    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"=[^&]*", " ")
    return F.array_distinct(F.concat(words(host_of(url), "host:"), words(path_of(url), "path:"), words(query, "query:")))


def mined_combinations(labelled: DataFrame, support: float, confidence: float, lift: float) -> DataFrame:
    """``words``, ``confidence`` and ``index_word`` of each word combination that marks bad pages.

    ``labelled`` has ``words`` and ``bad``.  A combination is kept if none of
    its parts marks bad pages as surely.
    """
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("words", F.lit(BAD))).otherwise(F.col("words")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = (model.associationRules.where((F.col("consequent") == F.array(F.lit(BAD))) & (F.col("lift") >= lift))
             .select(F.col("antecedent").alias("words"), "confidence"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"), "freq")
    rarest = (rules.withColumn("word", F.explode("words")).join(single, "word").groupBy("words", "confidence")
              .agg(F.min_by("word", "freq").alias("index_word")))
    shorter = rarest.select(F.col("words").alias("part"), F.col("confidence").alias("part_confidence"), F.explode("words").alias("word"))
    implied = (rules.withColumn("word", F.explode("words")).join(shorter, "word")
               .where((F.size("part") < F.size("words")) & (F.size(F.array_except("part", "words")) == 0)
                      & (F.col("part_confidence") >= F.col("confidence"))).select("words").distinct())
    return rarest.join(implied, "words", "left_anti")


def judged(pages: DataFrame, labels: DataFrame, rules: dict[str, str], support: float = 0.002, least_pages: int = 20,
           confidence: float = 0.6, lift: float = 1.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page, and the confidence of the combination that blocked it.

    ``labels`` (``doc_id, quality, toxic``) judges documents; a page's address
    ends in the number of the document it shows.  A combination needs both the
    share ``support`` of labelled pages and ``least_pages`` of them.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    seen = (pages.select("page_id", "url", host.alias("host"), path.alias("path"), address_words(F.col("url")).alias("words"))
            .withColumns({"rule": rule, "ruled": ruled}))
    shown = F.expr(r"try_cast(regexp_extract(path, '(\\d+)(\\.\\w+)?/?$', 1) as bigint)")
    known = labels.select("doc_id", ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
    labelled = seen.select(shown.alias("doc_id"), "words").join(known, "doc_id").select("words", "bad")
    needed = min(1.0, max(support, least_pages / max(1, labelled.count())))
    combinations = mined_combinations(labelled, needed, confidence, lift)
    # By address, as ids may be null or repeated.
    blocked = (seen.where("rule is null").select("url", "words", F.explode("words").alias("index_word"))
               .join(combinations.withColumnRenamed("words", "needed"), "index_word")
               .where(F.size(F.array_except("needed", "words")) == 0)
               .groupBy("url").agg(F.max("confidence").alias("confidence")))
    mined = F.when(F.col("rule").isNull(), F.col("confidence"))
    verdict = F.coalesce("ruled", F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return seen.join(blocked, "url", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), mined.alias("confidence"))
