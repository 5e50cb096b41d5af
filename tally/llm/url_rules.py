"""Allow or block URLs by large sets of pattern rules.

Rules are written like the entries of public filter lists:

* ``||example.org/es/`` fits the host example.org and all its subdomains, if the path starts so;
* ``^free-bets^`` fits anywhere; ``^`` is any character that is not a letter or digit, or an end.

Running every rule's regular expression on every URL would cost rules times URLs. Instead each
rule is filed under one literal token that any URL it fits must hold as a whole: the one that the
fewest URLs hold. A URL's tokens then fetch the few rules that can fit, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile("[a-z0-9]+")

#: Site rules, the longest that fits decides.
SITE_RULES = {
    "||org/": "allow",
    "||example.org/es/": "block",
    "||example.org/en/1": "block",
    "||com/fr/": "allow",
    "||com/de/": "block",
}
#: Names of advertising, gambling, adult and pharmacy sites, for URLs that no site rule fits.
WORD_RULES = {
    "^ad-server^": "block",
    "^ads^": "block",
    "^adserver^": "block",
    "^adult-x^": "block",
    "^casino^": "block",
    "^cheap-pills^": "block",
    "^free-bets^": "block",
    "^porn^": "block",
    "^spam-farm^": "block",
    "^viagra^": "block",
}
#: Rules that one worker may hold; a longer list is refused, as every worker holds it whole.
MOST_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    text: str
    verdict: str

    @property
    def is_site(self) -> bool:
        return self.text.startswith("||")

    @property
    def pattern(self) -> str:
        """The regular expression for host and path."""
        body = re.escape(self.text.removeprefix("||")).replace(r"\^", "(?:^|$|[^A-Za-z0-9])")
        return r"(?:[^/]*\.)?" + body if self.is_site else "(?s:.*)" + body

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that every URL it fits holds as whole tokens, in lower case."""
        body = self.text.removeprefix("||").lower()
        return [
            m[0] for m in TOKEN.finditer(body)
            if (m.start() > 0 or self.is_site) and m.end() < len(body)
        ]


def parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://``."""
    url = F.coalesce(F.col(url), F.lit(""))
    after = F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(after, "^[^/]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), after.substr(
        F.length(host) + 1, F.length(after)
    )


def token_counts(urls: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of ``tokens``."""
    held = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([a-z0-9]+)"), 1))
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    rows = urls.select(F.explode(held).alias("token")).join(F.broadcast(wanted), "token")
    return {r.token: r.n for r in rows.groupBy("token").agg(F.count("*").alias("n")).collect()}


class RuleIndex:
    """Rules by their rarest token, with the judgement of one URL."""

    def __init__(self, rules: list[Rule], counts: dict[str, int]):
        self.rules: dict[str | None, list[tuple[Rule, re.Pattern]]] = {}
        for rule in rules:
            token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            self.rules.setdefault(token, []).append((rule, re.compile(rule.pattern)))

    def fitting(self, place: str) -> Iterator[Rule]:
        """Rules that fit host and path. Rules without any literal token are always tried."""
        for token in {None, *TOKEN.findall(place.lower())}:
            for rule, pattern in self.rules.get(token, ()):
                if pattern.match(place):
                    yield rule

    def judge(self, place: str) -> tuple[str | None, str]:
        """The longest fitting site rule and its verdict; else whether a word rule blocks."""
        found = list(self.fitting(place))
        if site := max((r for r in found if r.is_site), key=lambda r: len(r.text), default=None):
            return site.text[2:], site.verdict
        return None, "block" if any(r.verdict == "block" for r in found) else "allow"


def judged_urls(
    pages: DataFrame, rules: dict[str, str] | None = None, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    ``rule`` is the longest site rule that fits, with its verdict; without one it is null, and the
    URL is blocked if a word rule says so. A URL that is null or has no ``://`` has an empty host
    and path, and is allowed. Repeated rows are judged alike; other columns are ignored.
    """
    listed = [Rule(*r) for r in (SITE_RULES | WORD_RULES if rules is None else rules).items()]
    if len(listed) > MOST_RULES:
        raise ValueError(f"{len(listed)} rules; a worker may hold {MOST_RULES}")
    host, path = parts("url")
    urls = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url")).select(
        "page_id", host.alias("host"), path.alias("path")
    )
    index = RuleIndex(listed, token_counts(urls, {t for r in listed for t in r.tokens}))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judge(place: pa.Array) -> pa.Array:
        found = [index.judge(p) for p in place.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
            names=["rule", "verdict"],
        )

    return urls.withColumn("found", judge(F.concat("host", "path"))).select(
        "page_id", "host", "path", "found.rule", "found.verdict"
    )


def judged_urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return judged_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
