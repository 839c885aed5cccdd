"""Rates at which documents enter a training mix with given domain weights.

Domains are known for a labelled table only. A classifier learned from it
gives every document a probability for each domain (a soft membership), from
the endings of its words. Each document then gets a nonnegative rate, its
expected number of copies in the mix. Projected gradient descent on the
squared error fits the rates so that the expected tokens of every domain
match their targets. All work on documents is done by Spark SQL functions;
the driver holds numbers per domain and per word ending only.
"""

import json
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

log = logging.getLogger(__name__)

_ENDINGS = 2048   # word endings are hashed into so many features
_SHARPNESS = 20   # words' worth of evidence that a whole text's average counts for


def _features(text: Column) -> Column:
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(F.right(w, F.lit(2))), F.lit(_ENDINGS)).cast("int"))


def _numbers(values: list[float]) -> Column:
    """A constant array column, folded when the query is planned."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def learn_domains(docs: DataFrame, labelled: DataFrame, most: int = 20_000) -> dict[str, list[float]]:
    """Log probability of each word ending in each domain, then the domain's log share.

    ``labelled`` has ``doc_id`` and ``domain``; about ``most`` of its rows are
    used when there are more, chosen by a hash of ``doc_id``.
    """
    known = labelled.select("doc_id", "domain").dropna().dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(known, "doc_id")
    counted = texts.select("domain", F.explode_outer(_features(F.col("text"))).alias("f")).groupBy("domain", "f").count()
    sizes = {r["domain"]: r["count"] for r in texts.groupBy("domain").count().collect()}
    counts = {d: [0.5] * _ENDINGS for d in sorted(sizes)}
    for r in counted.where("f is not null").collect():
        counts[r["domain"]][r["f"]] += r["count"]
    return {d: [math.log(c / sum(cs)) for c in cs] + [math.log(sizes[d] / sum(sizes.values()))] for d, cs in counts.items()}


def memberships(docs: DataFrame, model: dict[str, list[float]]) -> DataFrame:
    """(doc_id, n_tokens, p0, p1, ...): words, and the probability of each domain in the model's order."""
    def evidence(endings: Column) -> Column:
        return F.aggregate("f", F.lit(0.0), lambda total, i: total + F.get(endings, i))

    score = [evidence(_numbers(w[:-1])) / F.greatest(F.size("f"), F.lit(1)) * _SHARPNESS + F.lit(w[-1])
             for w in model.values()]
    scored = docs.select("doc_id", _features(F.col("text")).alias("f")).select(
        "doc_id", F.size("f").cast("long").alias("n_tokens"), *(s.alias(f"s{i}") for i, s in enumerate(score)))
    top = F.greatest(*(F.col(f"s{i}") for i in range(len(score)))) if len(score) > 1 else F.col("s0")
    parts = scored.select("doc_id", "n_tokens", *(F.exp(F.col(f"s{i}") - top).alias(f"e{i}") for i in range(len(score))))
    total = sum((F.col(f"e{i}") for i in range(len(score))), F.lit(0.0))
    return parts.select("doc_id", "n_tokens", *((F.col(f"e{i}") / total).alias(f"p{i}") for i in range(len(score))))


def fit_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tokens: float | None = None,
              thin: list[str] | None = None, tolerance: float = 1e-4, most_steps: int = 60) -> DataFrame:
    """Rate of every document in a mix whose domains have the weights ``targets``.

    ``targets`` gives each domain's share of the mix (scaled to a sum of one;
    a domain left out gets none). ``tokens`` is the size of the mix in words,
    by default the documents' own. Descent stops once every domain is within
    ``tolerance`` of its target, as a share of the mix, or after
    ``most_steps`` steps, when a target is out of reach.

    With ``thin``, only documents of the domains it names can get a rate below
    1; a document's label decides, or else its likeliest domain. The mix is then
    by default as large as it takes for no other domain to shrink, and other
    domains without a target keep their share of the documents' words.

    Returns ``doc_id``, ``n_tokens`` (long), ``domain`` (the likeliest),
    ``membership`` (its probability), ``rate`` (double, 0 or more) and
    ``met_targets`` (whether every domain came within ``tolerance``), one row
    per input row. Null and empty texts have no tokens and get the rate of
    their likeliest domains. Without labelled rows all rates are 1 and
    ``domain`` is null. An empty table gives an empty result.
    """
    model = learn_domains(docs, labelled)
    if not model:
        words = F.size(_features(F.col("text"))).cast("long")
        return docs.select("doc_id", words.alias("n_tokens"), F.lit(None).cast("string").alias("domain"),
                           F.lit(None).cast("double").alias("membership"), F.lit(1.0).alias("rate"),
                           F.lit(False).alias("met_targets"))
    p = [F.col(f"p{i}") for i in range(len(model))]
    best = F.greatest(*p) if len(p) > 1 else p[0]
    domain = F.coalesce(*(F.when(x == best, F.lit(d)) for x, d in zip(p, model)))
    members, least, whole = memberships(docs, model), F.lit(0.0), []
    if thin is not None:
        whole = [d for d in model if d not in thin]
        known = labelled.dropna(subset=["doc_id", "domain"]).groupBy("doc_id").agg(
            F.bool_or(~F.col("domain").isin(thin)).alias("whole"))
        members = members.join(known, "doc_id", "left").withColumn(
            "least", F.coalesce("whole", ~domain.isin(thin)).cast("double")).drop("whole")
        least = F.col("least")
    members = materialize(members)

    def totals(rate: Column) -> list[float]:
        return [x or 0.0 for x in members.agg(*(F.sum(F.col("n_tokens") * rate * x) for x in p)).first()]

    rate = F.lit(1.0)
    held = now = totals(rate)
    weight = [max(0.0, targets.get(d, 0.0)) for d in model]
    free = [h / max(sum(held), 1.0) if d in whole and not w else 0.0 for d, h, w in zip(model, held, weight)]
    weight = [f or w * (1 - sum(free)) / (sum(weight) or 1.0) for f, w in zip(free, weight)]
    if not sum(weight):
        raise ValueError("no target is positive for the domains " + json.dumps(list(model)))
    grown = [h * sum(weight) / w for d, h, w in zip(model, held, weight) if w and d in whole]
    size = tokens or max([*grown, sum(held) if not grown else 0.0])
    want = [size * w / sum(weight) for w in weight]
    for step in range(most_steps + 1):
        over = [a - b for a, b in zip(now, want)]
        met = max(map(abs, over)) <= tolerance * max(size, 1)
        if met or step == most_steps:
            break
        # The gradient for a document is its memberships times the domains' errors, scaled by the domains' sizes.
        change = sum((x * F.lit(o / max(h, 1.0)) for x, o, h in zip(p, over, held)), F.lit(0.0))
        rate = F.greatest(least, rate - change)
        now = totals(rate)
    if not met:
        log.warning("mix: after %s steps these domains are off their targets by %s words", most_steps, dict(zip(model, over)))
    return members.select("doc_id", "n_tokens", domain.alias("domain"), best.alias("membership"), rate.alias("rate"),
                          F.lit(met).alias("met_targets"))


def draw(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: each document as often as its rate says.

    The whole part of a rate gives so many copies; the rest one more with that
    probability, decided by a hash of ``doc_id`` and ``seed``. Rows without a
    rate stay once. Returns the columns of ``docs``.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = rates.select("doc_id", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast(
        "int").alias("_copies")).dropDuplicates(["doc_id"])
    times = F.coalesce("_copies", F.lit(1))
    return docs.join(copies, "doc_id", "left").where(times > 0).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)
