"""Mix documents so that domains reach target shares of all tokens.

Domains come from a labelled table.  A Bernoulli naive Bayes classifier over the
words that tell the domains apart gives every document soft memberships.  Then
projected Newton steps find document rates of at least 0, as near to 1 as can be,
for which the expected tokens of each domain match the targets by least squares.
Each step is one Spark aggregation over a narrow table; only sums for each
domain and pair of domains come back.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.storage import Stage, small_side

#: Labelled documents that the classifier is fitted on, at most.
LABELLED = 20_000
#: Words that the classifier may use, and the evidence (G statistic) each needs.
FEATURES, EVIDENCE = 256, 25.0
#: How much the rates' distance from 1 counts beside the errors of the domains.
NEARNESS = 1e-6
#: Steps end when the gradient is below this share of all tokens.
TOLERANCE = 1e-7
#: A step isn't halved below this part of it.
LEAST_STEP = 1e-6
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS)


def _features(text: Column) -> Column:
    """A text's words, and its characters other than a-z, digits and blanks:
    odd symbols tell rough text from prose."""
    rest = F.translate(F.lower(F.coalesce(text, F.lit(""))), "abcdefghijklmnopqrstuvwxyz0123456789 \n", "")
    return F.concat(_words(text), F.split(rest, ""))


def _looked_up(table: Column):
    return lambda total, word: total + F.element_at(table, word)


class DomainModel:
    """Log-odds of each domain: a base value, and weights of the words found."""

    def __init__(self, domains: list[str], base: list[float], weights: dict[str, list[float]]):
        self.domains, self.base, self.weights = domains, base, weights

    def held(self, words: Column) -> Column:
        """The words of a text that the classifier knows, each once."""
        return F.array_intersect(words, F.array(*[F.lit(w) for w in sorted(self.weights)]).cast("array<string>"))

    def with_posteriors(self, df: DataFrame, held: str) -> DataFrame:
        """``df`` with the array ``p`` of probabilities, in the order of ``domains``."""
        features = sorted(self.weights)
        scores = [f"_score{k}" for k in range(len(self.domains))]
        for k, score in enumerate(scores):
            value = F.lit(float(self.base[k]))
            if features:
                table = F.map_from_arrays(F.array(*[F.lit(w) for w in features]), F.array(*[F.lit(float(self.weights[w][k])) for w in features]))
                value = F.aggregate(held, value, _looked_up(table))
            df = df.withColumn(score, value)
        odds = lambda k: sum(F.exp(F.least(F.col(s) - F.col(scores[k]), F.lit(500.0))) for s in scores)
        return df.withColumn("p", F.array(*[1 / odds(k) for k in range(len(scores))]).cast("array<double>")).drop(*scores)


def fit_domains(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DomainModel:
    """Fit on at most ``LABELLED`` rows of ``labels`` (doc_id, domain), chosen
    by a hash of the id.  Rows with a null are left out; without any other the
    model has no domains."""
    stage = Stage(documents.sparkSession, "domains")
    chosen = labels.select(F.col(doc_id).alias("id"), "domain").dropna().distinct().orderBy(F.xxhash64("id"), "id", "domain").limit(LABELLED)
    known = stage.write(
        documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(stage.write(chosen)), "id").select("domain", F.array_distinct(_features(F.col("text"))).alias("words"))
    )
    sizes = {r["domain"]: r["count"] for r in known.groupBy("domain").count().collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        return DomainModel([], [], {})
    counts = known.select("domain", F.explode("words").alias("word")).where("word != ''").groupBy("word").pivot("domain", domains).count().fillna(0)
    found = sum(F.col(f"`{d}`") for d in domains)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * sum(
        part(F.col(f"`{d}`"), found * sizes[d] / total) + part(sizes[d] - F.col(f"`{d}`"), (total - found) * sizes[d] / total) for d in domains
    )
    best = counts.withColumn("_evidence", evidence).where(F.col("_evidence") >= EVIDENCE).orderBy(F.desc("_evidence"), "word").limit(FEATURES).collect()
    rate = lambda row, d: (row[d] + 0.5) / (sizes[d] + 1)
    base = [math.log(sizes[d] / total) + sum(math.log(1 - rate(r, d)) for r in best) for d in domains]
    return DomainModel(domains, base, {r["word"]: [math.log(rate(r, d) / (1 - rate(r, d))) for d in domains] for r in best})


def least_squares_prices(totals: Callable, have: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """The price of each domain for which the rates meet ``goal`` by least squares.

    The squared errors, relative to what the domains ``have``, are minimized
    together with ``NEARNESS`` times the squared distance of the rates from 1.
    Then a price is its domain's relative error over ``NEARNESS``, and the prices
    minimize a convex function with one variable for each domain.  Newton steps
    go on until its gradient is below ``TOLERANCE`` of all tokens.
    """
    have, prices = np.maximum(have, 1e-9 * max(have.sum(), 1.0)), np.zeros(len(have))

    for nearness in np.geomspace(0.1, NEARNESS, 1 + round(math.log10(0.1 / NEARNESS))):  # each start is near its end

        def at(prices: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            found, products, squares = totals(prices)
            value = squares + goal @ prices + nearness / 2 * have @ prices**2
            return value, nearness * have * prices + goal - found, products + np.diag(nearness * have)

        value, gradient, curvature = at(prices)
        while np.abs(gradient).max() > TOLERANCE * have.sum():
            step, size = np.linalg.solve(curvature, -gradient), 1.0
            after = at(prices + step)
            while after[0] > value + 1e-4 * size * (gradient @ step) and size > LEAST_STEP:
                size /= 2
                after = at(prices + size * step)
            if size <= LEAST_STEP:  # as exact as the sums are
                break
            prices, (value, gradient, curvature) = prices + size * step, after
    return prices


def mixing_rates(
    documents: DataFrame, labels: DataFrame, weights: dict[str, float], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, text_hash, n_tokens, domains, rate) per document: how many copies
    of it the mix takes on average.  ``domains`` maps each domain to its
    posterior.

    ``weights`` are the target shares; domains without one get 0.  The mix is as
    large as it can be without any domain growing.  Where soft memberships put the
    targets out of reach, it comes as near to them as any rates do.  A text without
    words has no tokens and keeps the rate 1; repeated rows each have a rate.
    Where no labelled document has a domain, every rate is 1 and ``domains`` empty.
    """
    model = fit_domains(documents, labels, doc_id, text)
    stage = Stage(documents.sparkSession, "mixing")
    words = F.col("words")
    blank = (F.element_at(words, 1) == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    known = stage.write(
        documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), _words(F.col(text)).alias("words"), _features(F.col(text)).alias("features"))
        .select("id", "text_hash", (F.size(words) - blank).cast("long").alias("n"), F.array_sort(model.held(F.col("features"))).alias("held"))
    )
    table = stage.write(model.with_posteriors(known, "held").drop("held"))
    # Documents with equal posteriors have equal rates: one row with all their tokens.
    alike = stage.write(table.where("n > 0").groupBy("p").agg(F.sum("n").alias("n")))
    domains = range(len(model.domains))

    def rates(prices: np.ndarray) -> Column:
        """1, less the prices of the document's domains, but at least 0."""
        return F.greatest(F.lit(0.0), 1 - sum(F.col("p")[k] * float(prices[k]) for k in domains))

    def totals(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected tokens of each domain; how prices change them, which is the
        domains' products over all documents that still have a rate; and the
        tokens times half the squared rates."""
        rated = alike.withColumn("r", rates(prices))
        n, p, r = F.col("n"), F.col("p"), F.col("r")
        open_ = (r > 0).cast("int")
        sums = [F.sum(n * p[k] * r) for k in domains] + [F.sum(n * open_ * p[j] * p[k]) for j in domains for k in domains] + [F.sum(n * r * r / 2)]
        found = np.array([x or 0.0 for x in rated.agg(*sums).first()])
        return found[: len(domains)], found[len(domains) : -1].reshape(len(domains), -1), found[-1]

    named = F.map_from_arrays(F.array(*[F.lit(d) for d in model.domains]).cast("array<string>"), F.col("p"))
    result = lambda rate: table.select(F.col("id").alias(doc_id), "text_hash", F.col("n").alias("n_tokens"), named.alias("domains"), rate.alias("rate"))
    if not model.domains:
        return result(F.lit(1.0))
    now = totals(np.zeros(len(domains)))[0]
    share = np.array([weights.get(d, 0.0) / sum(weights.values()) for d in model.domains])
    goal = share * min([h / s for h, s in zip(now, share) if s > 0], default=0.0)
    prices = least_squares_prices(totals, now, goal)
    return result(F.when(F.col("n") == 0, 1.0).otherwise(rates(prices)))


def mixed(
    documents: DataFrame, labels: DataFrame, weights: dict[str, float], doc_id: str = "doc_id", text: str = "text", whole: bool = False
) -> DataFrame:
    """``documents`` with each row as often as its rate says.

    A hash of the id turns the fraction of a rate into a copy more or none, so
    domains get their shares whatever the rates, and a rerun gives the same rows.
    With ``whole`` rates are rounded instead: a filter that keeps each document
    with a rate of one half or more.
    """
    stage = Stage(documents.sparkSession, "mixed")
    # Rates depend on the text alone, and most are near 1: join only those that may change a row.
    changes = (F.floor(F.col("rate") + 0.5) != 1) if whole else (F.col("rate") != 1)
    rated = stage.write(mixing_rates(documents, labels, weights, doc_id, text).where(changes).groupBy("text_hash").agg(F.min("rate").alias("rate")))
    chance = F.lit(0.5) if whole else F.pmod(F.xxhash64(documents[doc_id], F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    joined = documents.join(small_side(rated), F.xxhash64(documents[text]) == rated["text_hash"], "left")
    times = F.coalesce(F.floor(rated["rate"] + chance), F.lit(1)).cast("int")
    once = F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))
    return joined.select(*[documents[c] for c in documents.columns], once.alias("_copy")).select(*[documents[c] for c in documents.columns])
