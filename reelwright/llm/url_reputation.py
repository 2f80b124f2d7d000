"""Filtering URLs by the reputation of their hosts, learned from labelled pages by empirical Bayes.

Hosts lie in registered domains, and those in suffixes. Each one's rate of bad pages is taken to be drawn from a
beta distribution around its parent's, whose strength is estimated from how much the siblings differ. A host with
few labels thus stays near its domain's rate, and is blocked only if its rate is high beyond reasonable doubt.
Pages are counted per host before anything is joined, and only built-in functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.steps import staged
from reelwright.operators.relational import isin_large_list, skew_join

ALLOW, BLOCK = "allow", "block"
# The labels under which countries run second-level registries, as in co.kr or gob.mx.
REGISTRY_LABELS = (
    "ac asso biz co com ed edu gen go gob gouv gov govt gv id in info lg ltd me mil name ne net nhs nom or org plc "
    "res sch web"
).split()
# A prior counts as this many pages at least and at most, and as the last if no siblings can be compared.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The characters that HTML has to escape; the ampersand comes last so that nothing is unescaped twice.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&amp;": "&",
}


class UrlRule(NamedTuple):
    """A fixed verdict for a host with its subdomains, and for the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    deviations: float = 2.0,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Allow or block each of ``(page_id, url)``, learning from ``outcomes`` of ``(url, is_bad)``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``labelled_pages``, posterior
    ``bad_rate`` and ``lower_bound``. The longest rule that fits decides, and of equally long ones the first.
    Without one, a page is blocked if the bound, which lies ``deviations`` standard deviations below the rate,
    exceeds ``max_bad_rate``. A suffix is a last label, one of the ``REGISTRIES`` under a two-letter country, or
    one of the ``suffixes``, which may be a whole public suffix list.

    A url that is null or lacks ``://`` has an empty host and path, and such pages share one reputation. Every row
    gets a verdict, so ids may be null or repeated. Each outcome counts, repeated or not, unless ``is_bad`` is null.
    Without outcomes only rules block. Urls of any length are read whole. No pages give no rows.
    """
    located = pages.select("page_id", *_host_and_path_columns())
    seen = outcomes.select(_host_and_path_columns()[0], F.col("is_bad").cast("boolean"))
    reputation = compute_host_reputation(
        seen.unionByName(located.select("host"), allowMissingColumns=True), suffixes
    )
    bound = F.greatest(F.col("bad_rate") - deviations * F.col("deviation"), F.lit(0.0))
    judged = skew_join(
        located, reputation.withColumn("lower_bound", bound), ["host"], "left"
    )

    by_reputation = F.when(F.col("lower_bound") > max_bad_rate, BLOCK).otherwise(ALLOW)
    return judged.withColumn("fitting", _select_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        F.coalesce("fitting.verdict", by_reputation).alias("verdict"),
        "labelled_pages",
        "bad_rate",
        "lower_bound",
    )


def _host_and_path_columns() -> list[Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return [
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ]


def _select_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    chosen = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for host, path, verdict in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col(
            "path"
        ).startswith(path)
        chosen = chosen.when(
            fits,
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
    return chosen


def compute_host_reputation(
    outcomes: DataFrame, suffixes: Sequence[str] = ()
) -> DataFrame:
    """``(host, domain, labelled_pages, bad_rate, deviation)``: the posterior of every host in ``(host, is_bad)``."""
    counts = outcomes.groupBy("host").agg(
        F.count("is_bad").alias("pages"), F.count_if("is_bad").alias("bad")
    )
    keys = ["everything", "suffix", "domain", "host"]
    level = _with_domain_and_suffix(counts, suffixes)
    levels = []
    # Upwards. Pages of one child are alike, so however many it has, it tells its parent only so much.
    while len(keys) > 1:
        level = staged(level)
        strength = _estimate_prior_strength(level, parent=keys[-2])
        level = level.withColumn("weight", (strength + 1) / (strength + F.col("pages")))
        levels.append((level, keys[-2], strength))
        keys = keys[:-1]
        level = level.groupBy(*keys).agg(
            *(F.sum(F.col("weight") * F.col(n)).alias(n) for n in ("pages", "bad"))
        )

    # Downwards, from a uniform prior. A child's prior leaves out what the parent learned from that child.
    posterior = level.withColumns(
        {"alpha": F.col("bad") + 1, "mass": F.col("pages") + 2}
    )
    for level, parent, strength in reversed(levels):
        joined = skew_join(level, posterior.select(parent, "alpha", "mass"), [parent])
        others = F.expr("mass - weight * pages")
        prior_rate = F.expr("alpha - weight * bad") / others
        prior_mass = others * strength / (others + strength + 1)
        prior_mass = F.greatest(prior_mass, F.lit(MIN_STRENGTH))
        updated = {
            "alpha": prior_rate * prior_mass + F.col("bad"),
            "mass": prior_mass + F.col("pages"),
        }
        posterior = joined.withColumns(updated)
    rate = F.col("alpha") / F.col("mass")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("mass") + 1)).alias("deviation")
    return posterior.select(
        "host",
        "domain",
        F.col("pages").alias("labelled_pages"),
        rate.alias("bad_rate"),
        deviation,
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix``, ignoring user and port. An IP address is its own domain."""
    named = hosts.withColumn(
        "name", F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    )

    def last_labels(count: int) -> Column:
        return F.substring_index("name", ".", -count)

    ancestors = F.when(
        F.col("name").rlike(r"^(\[.*\]|[\d.]+)\z"), F.array("name", F.lit(""))
    )
    for count in sorted(
        {suffix.count(".") + 1 for suffix in suffixes} - {1}, reverse=True
    ):
        as_long = (suffix for suffix in suffixes if suffix.count(".") + 1 == count)
        is_listed = isin_large_list(f"substring_index(name, '.', -{count})", as_long)
        ancestors = ancestors.when(
            is_listed, F.array(last_labels(count + 1), last_labels(count))
        )
    is_registry = last_labels(2).rlike(rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z")
    ancestors = ancestors.when(is_registry, F.array(last_labels(3), last_labels(2)))
    ancestors = ancestors.otherwise(F.array(last_labels(2), last_labels(1)))
    return named.withColumns(
        {"domain": ancestors[0], "suffix": ancestors[1], "everything": F.lit(0)}
    ).drop("name")


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """The beta prior's ``alpha + beta``, from how far siblings' rates differ beyond chance (Kleinman 1973).

    A child's say levels off as its pages grow, so one huge host does not set the strength for all.
    """
    pages = F.col("pages")
    rate = F.col("bad") / F.col("pages")
    say = pages / (pages + DEFAULT_STRENGTH)
    total = F.sum(say)
    mean = F.sum(say * rate) / F.sum(say)
    chance = F.sum(say / pages) - F.sum(say * say / pages) / total
    # If the pages of one child have the correlation rho, the excess is expected to be rho times the scale.
    families = children.filter(pages > 0).groupBy(parent)
    moments = families.agg(
        (
            F.sum(say * rate * rate) - total * mean * mean - mean * (1 - mean) * chance
        ).alias("excess"),
        (mean * (1 - mean) * (total - F.sum(say * say) / total - chance)).alias(
            "scale"
        ),
    )
    excess, scale = moments.agg(F.sum("excess"), F.sum("scale")).first()
    if not scale or scale < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(url, is_bad)`` for the pages whose article is a labelled document: bad if it is toxic or of low quality.

    Pages and documents share no id, so they are matched on the article's text without headline, tags and white space.
    Every page gives one row. Repeated ids and texts are bad if any of their labels says so, and a page that matches no
    labelled document has a null ``is_bad``. Pages and texts of any length are read whole.
    """
    judged = labels.groupBy("doc_id").agg(
        F.expr("max(toxic = 1 OR quality = 0)").alias("is_bad")
    )
    labelled = skew_join(
        docs.select("doc_id", _content_hash(F.col("text"))), judged, ["doc_id"]
    )
    verdicts = labelled.groupBy("content").agg(F.max("is_bad").alias("is_bad"))

    article = F.regexp_extract("html", r"(?is)<article\b[^>]*>(.*)</article>", 1)
    text = F.regexp_replace(article, r"(?is)<h1\b.*?</h1>|<[^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return skew_join(
        pages.select("url", _content_hash(text)), verdicts, ["content"], "left"
    ).select("url", "is_bad")


def _content_hash(text: Column) -> Column:
    """A digest of the text without white space; null if nothing else is there."""
    return F.nullif(F.md5(F.regexp_replace(text, r"\s+", "")), F.md5(F.lit(""))).alias(
        "content"
    )
