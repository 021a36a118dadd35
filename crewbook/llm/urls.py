"""URL filter: host and path rules first, a classifier for every other URL.

A rule names a host and the start of a path. It fits that host and its subdomains;
of the rules that fit, the longest decides (equally long: the longer host). URLs
without a rule go to a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.

Results: a null URL, or one without ``://``, has an empty host and path and is judged
like any other; repeated rows get equal verdicts; without labelled URLs the classifier
allows everything; an empty table gives an empty result. Input columns named like an
output column are replaced.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``verdict`` for URLs of ``host`` and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _decided(rules: list[Rule]) -> Column:
    """The text and verdict of the longest rule that fits ``host`` and ``path``; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fitting = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in longest_first]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(part: str, sizes: range) -> Column:
    """Character n-grams of a URL part between marks for its ends, each led by the part's name; digits count as 0."""
    marked = F.concat(F.lit("<"), F.regexp_replace(part, "[0-9]", "0"), F.lit(">"))
    found = F.concat(*[F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in sizes])
    return F.transform(found, lambda gram: F.concat(F.lit(part), gram))


def _with_grams(urls: DataFrame) -> DataFrame:
    """``urls`` (column ``url``) with ``host``, ``path`` and the ``grams`` of both."""
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return parts.withColumn("grams", F.concat(_grams("host", range(3, 6)), _grams("path", range(3, 6))))


def fit(labelled: DataFrame, buckets: int = 1 << 16) -> PipelineModel | None:
    """Learn from ``url`` and ``blocked`` (boolean) of a small labelled table; rows with a null in either don't count.

    The table is read as one partition: it is small, and every step of the solver would
    otherwise start a task for each of its files.
    """
    rows = _with_grams(labelled.where("url is not null and blocked is not null").select("url", F.col("blocked").cast("double")))
    rows = rows.coalesce(1)
    if rows.isEmpty():
        return None
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    solver = LogisticRegression(labelCol="blocked", regParam=0.001, standardization=False, maxIter=200)
    return PipelineModel([hashed, solver.fit(hashed.transform(rows))])


def judge(pages: DataFrame, model: PipelineModel | None, rules: list[Rule] = ()) -> DataFrame:
    """``pages`` (column ``url``) with ``host``, ``path``, the deciding ``rule`` (null if none) and the ``verdict``."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = _with_grams(pages.select(F.struct(*kept).alias("page"), "url"))
    guess = F.lit(ALLOW)
    if model is not None:
        rows, guess = model.transform(rows), F.when(F.col("prediction") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    rows = rows.withColumn("by_rule", _decided(list(rules)))
    return rows.select("page.*", "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", guess).alias("verdict"))
