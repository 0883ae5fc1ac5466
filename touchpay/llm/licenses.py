"""Licence notices in documents, by ordered signature rules.

A text that holds none of a few telling word parts is done at once. In the others, the words
that are some rule's keyword select the rules to run, through an equality join. Every match is
an interval of words; one that lies inside an interval of the same or a better level is
suppressed, so "GNU General Public License version 3" is one detection. Fixed phrases are
searched like rules, but never suppressed.

All steps are column expressions. Matches are numbered and compared in windows over one
document's matches, so the cost stays linear in texts that repeat a notice many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpay.llm.license_rules import PHRASES, RULES
from touchpay.operators.purchases import evaluate_once

# What no word contains, in lower-case text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every rule and phrase matches only texts that hold one of these.
TELLING = (
    "licen", "copyright", "reserved", " cc", "gpl", "public domain", "gfdl", "mpl ", "epl ", "eupl", "cddl", " ms pl",
    " ms rl", "perl itself", "wtfpl", "beerware", "mulan", "cecill", "sspl", "bsd", "osl ", "attribution", "commons",
    "odbl", "odc by", "pddl", "cdla", "rail", "proprietary", "unauthorized", "eula", "permission", "written",
    "warrant", "apache", "redistributions", "endorse", "published by", "mit no",
)
STRENGTH = {1: 1.0, 2: 0.8, 3: 0.5}
LEVELS = tuple(STRENGTH)


def _rules(spark) -> DataFrame:
    rows = [(i, *line.split("|", 3)) for i, line in enumerate(RULES.strip().splitlines(), 1)]
    # a rule stands once for each of its keywords
    rules = [
        (i, label, int(level), word, f"(?<= ){regex}(?= )", False)
        for i, label, level, words, regex in rows for word in words.split(",")
    ]
    # a phrase's keyword is its first word
    rules += [(-i, label, 2, p.split()[0], f"(?<= ){p}(?= )", True) for i, (p, label) in enumerate(PHRASES.items(), 1)]
    return spark.createDataFrame(rules, "rule int, label string, level int, keyword string, regex string, phrase boolean")


def spaced_words(text: Column) -> Column:
    """The text's words in lower case (A-Z only), with one space around each; ' ' if none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    padded = F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), upper, lower), F.lit(" "))
    return F.regexp_replace(padded, GAP, " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def license_matches(docs: DataFrame) -> DataFrame:
    """Every match of a rule or phrase in ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``digest`` (a hash of id and text), ``rule`` (negative for phrases),
    ``label``, ``level``, ``phrase``, ``first`` and ``last`` (word positions from 0) and
    ``kept``, false if a match of the same or a better level covers it. Repeated rows of
    ``docs`` count once.
    """
    rules = _rules(docs.sparkSession)
    words = F.col("words")
    telling = F.lit(False)
    for part in TELLING:
        telling = telling | words.contains(part)
    keywords = sorted({r["keyword"] for r in rules.select("keyword").collect()})
    spaced = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"), spaced_words(F.col("text")).alias("words"))
    found = (
        evaluate_once(spaced)
        .filter(telling)
        .withColumn("keyword", F.explode(F.array_intersect(F.split("words", " "), F.array(*map(F.lit, keywords)))))
        .join(F.broadcast(rules), "keyword")
        .filter("words rlike regex")
    )
    # the stretches before each match, and the matches
    cut = found.select(
        "doc_id", "digest", "rule", "label", "level", "phrase",
        F.posexplode(
            F.arrays_zip(
                F.transform(F.expr("split(words, regex, -1)"), _spaces).alias("gap"),
                F.transform(F.expr("regexp_extract_all(words, regex, 0)"), _spaces).alias("size"),
            )
        ).alias("n", "m"),
    )
    cut = cut.dropDuplicates(["doc_id", "digest", "rule", "n"])
    ahead = Window.partitionBy("doc_id", "digest", "rule").orderBy("n")
    past = F.sum(F.col("m.gap") + F.coalesce("m.size", F.lit(0))).over(ahead) - F.col("m.size")
    placed = cut.withColumn("first", past - 1).withColumn("last", past - 1 + F.col("m.size")).filter("m.size IS NOT NULL")
    order = Window.partitionBy("doc_id", "digest").orderBy("first", F.desc("last"), "level", F.desc("rule"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.lit(-1).cast("long")
    for level in LEVELS:
        best = F.max(F.when((F.col("level") <= level) & ~F.col("phrase"), F.col("last"))).over(earlier)
        reach = F.when(F.col("level") == level, F.coalesce(best, F.lit(-1))).otherwise(reach)
    return placed.withColumn("kept", F.col("phrase") | (reach < F.col("last"))).drop("n", "m")


def _labels(which: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its words and licence notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the fixed phrases
    (their number, smallest and largest start, labels); ``labels`` adds those of the kept rule
    matches, and ``score`` is the strength of the best match, 0 without any. NULL and
    empty texts have no words and no notices.
    """
    matches = license_matches(docs)
    phrase, start = F.col("phrase"), F.when(F.col("phrase"), F.col("first"))
    strength = F.create_map(*[F.lit(x) for pair in STRENGTH.items() for x in pair])[F.col("level")]
    notices = matches.groupBy("doc_id", "digest").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        _labels(phrase).alias("base_labels"),
        _labels(F.col("kept")).alias("labels"),
        F.max(strength).alias("score"),
        F.count_if("kept").alias("n_notices"),
    )
    rows = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("digest"),
        (_spaces(spaced_words(F.col("text"))) - 1).cast("long").alias("n_words"),
    )
    same = rows["doc_id"].eqNullSafe(notices["doc_id"]) & (rows["digest"] == notices["digest"])
    return rows.join(notices, same, "left").select(
        rows["doc_id"],
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"),
    )
