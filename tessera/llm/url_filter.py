"""URLs allowed or blocked by rules, and by a character model where no rule fits.

The rules' own verdicts are the examples: one smoothed variable-order Markov model
is counted from the URLs they allow and one from those they block.  A character's
probability mixes all context lengths up to ``ORDER``, each weighted by how often
the context was followed by something new (Witten-Bell).  A URL's score is the mean
log-likelihood ratio of its characters; the threshold is set on ruled URLs that
the models haven't seen.

The counts are tables that grow with the URLs and are joined, not sent around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
ORDER = 4
#: One in so many ruled URLs sets the threshold instead of the counts.
HELD_OUT = 5
EDGE = "\x02"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` with A-Z in lower case, and path without query and fragment; both empty without ``://``."""
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and the start of ``path``; else null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = F.when(((F.col("host") == domain) | F.col("host").endswith(f".{domain}")) & F.col("path").startswith(slash + start), rule).otherwise(fits)
    return fits


def _character_ratios(windows: DataFrame) -> DataFrame:
    """(window, ratio): log p(last character | those before) when allowed, less that when blocked.

    ``windows`` is (window, allow, block) with the two models' counts.
    """
    suffixes = windows.select("allow", "block", F.explode(F.expr(f"transform(sequence(1, {ORDER + 1}), n -> right(window, n))")).alias("gram"))
    grams = suffixes.groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    context = F.expr("left(gram, length(gram) - 1)")
    contexts = grams.groupBy(context.alias("context"), F.length("gram").alias("size")).agg(
        *(f(k).alias(f"{n}_{k}") for k in ("allow", "block") for n, f in (("all", F.sum), ("new", lambda k: F.count_if(F.col(k) > 0)))))
    known = grams.join(contexts, (context == F.col("context")) & (F.length("gram") == F.col("size")))
    levels = (windows.select("window", F.explode(F.expr(f"transform(sequence(1, {ORDER + 1}), n -> right(window, n))")).alias("gram")).join(known, "gram")
              .groupBy("window").agg(F.array_sort(F.collect_list(F.struct("size", *(f"{n}{k}" for k in ("allow", "block") for n in ("", "all_", "new_"))))).alias("levels")))

    def log_probability(k: str) -> Column:
        return F.log(F.expr(f"aggregate(levels, 1D / 256, (p, x) -> if(x.all_{k} = 0, p, (x.{k} + x.new_{k} * p) / (x.all_{k} + x.new_{k})))"))

    return levels.select("window", (log_probability("allow") - log_probability("block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row of ``pages``.

    Where a rule fits, its verdict holds; else ``verdict`` is allow when ``score`` is at
    least the threshold.  A null URL or one without ``://`` has an empty host and path and is judged
    by its one character, the end.  If the rules allow or block nothing, there is nothing to
    learn from, every score is 0 or favours neither, and the threshold is 0.
    """
    checkpoint_dir(pages.sparkSession)
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(rules))
    verdicts = F.create_map(*[F.lit(x) for pair in (rules or {"": ""}).items() for x in pair])
    judged = judged.withColumn("ruled", F.try_element_at(verdicts, F.col("rule"))).withColumn("key", F.sha2(F.concat("host", F.lit("\n"), "path"), 256))

    urls = judged.groupBy("key").agg(F.first("host").alias("host"), F.first("path").alias("path"), F.first("ruled").alias("ruled"), F.count("*").alias("n"))
    held_out = F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0
    padded = F.concat(F.lit(EDGE * ORDER), "host", "path", F.lit(EDGE))
    characters = urls.select("key", "n", F.when(~held_out, F.col("ruled")).alias("example"), padded.alias("padded")).select(
        "key", "n", "example", F.explode(F.expr(f"transform(sequence(1, length(padded) - {ORDER}), i -> substring(padded, i, {ORDER + 1}))")).alias("window"))
    counts = characters.groupBy("window").agg(*(F.sum(F.when(F.col("example") == k, F.col("n")).otherwise(0)).alias(k) for k in ("allow", "block"))).checkpoint()
    scores = (characters.select("key", "window").join(_character_ratios(counts), "window")
              .groupBy("key").agg(F.round(F.avg("ratio"), 9).alias("score")).checkpoint())

    known = urls.where(held_out & F.col("ruled").isNotNull()).select("key", "ruled").join(scores, "key")
    bins = known.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(*(F.count_if(F.col("ruled") == k).alias(k) for k in ("allow", "block"))).toPandas().sort_values("bin")
    threshold = 0.0
    if len(bins) and bins["allow"].sum() and bins["block"].sum():
        errors = (bins["allow"].cumsum() - bins["allow"]) / bins["allow"].sum() + bins["block"][::-1].cumsum() / bins["block"].sum()
        best = bins["bin"][errors <= errors.min() + 1e-12] / 100
        threshold = float(best.iloc[best.abs().argmin()])
    return (judged.join(scores, "key")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score"))
