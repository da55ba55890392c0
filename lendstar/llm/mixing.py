"""Rates for documents so that a corpus meets target weights for its domains.

Domains are soft: a classifier trained on labelled documents gives every
document a probability for each domain.  Every document then gets a
nonnegative rate, the number of times it should occur, such that the expected
tokens of each domain make up the target share of the corpus:

    minimise  sum over domains k of (sum_d w_d p_dk x_d - t_k)^2 / s_k,   x_d >= 0

with w_d the document's share of all tokens, p_dk its domain probabilities, t
the targets and s the domains' present shares.  Projected gradient descent
starts from rates of 1, so documents change no more than they must.  The
matrix of second derivatives, measured per token, is at most 1 under these
weights, so steps of 1 converge; momentum makes them few, and is dropped
whenever the squares rise.  Steps end when the targets are met or the squares
stop falling; a warning says so if neither happens within ``MOST_STEPS``.

Only Spark expressions run on the documents.  A step is one aggregation that
returns two numbers per domain.  A document's rate is recomputed from the
latest steps, and written down after every ``KEPT_STEPS`` of them, so a lost
executor costs one task.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendstar.llm.staging import staged

WORD_BUCKETS = 4096
EVIDENCE_WORDS = 40
TRAINING_DOCUMENTS = 5000
TOLERANCE = 1e-4
MOST_STEPS = 600
KEPT_STEPS = 16
STALLED_STEPS = 20  # that together lower the squares by less than a thousandth


def _words(text: str) -> Column:
    """The words of a text, split at white space; an empty or NULL text has none."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def _word_buckets(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each document, with the word's bucket."""
    return docs.select(*keep, F.explode(_words("text")).alias("word")).select(
        *keep, F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)).alias("bucket"))


def train_domains(labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Naive Bayes from labelled documents (doc_id, text, domain): log probabilities per word bucket, and log priors.

    Fits on about ``TRAINING_DOCUMENTS`` documents picked by a hash of doc_id.
    Labels outside ``domains`` are ignored.  The table has ``WORD_BUCKETS``
    rows, one column per domain.
    """
    labelled = labelled.where(F.col("domain").isin(domains))
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    words = _word_buckets(labelled.where(draw < TRAINING_DOCUMENTS / max(total, 1)), "domain")
    counts = staged(words.groupBy("bucket").pivot("domain", domains).count().na.fill(0), "domain-words")
    sums = counts.agg(*[F.sum(F.col(f"`{d}`")).alias(d) for d in domains]).first()
    every = labelled.sparkSession.range(WORD_BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    logs = [F.log((F.coalesce(F.col(f"`{d}`"), F.lit(0)) + 1) / F.lit(float((sums[d] or 0) + WORD_BUCKETS))).alias(f"log_{k}")
            for k, d in enumerate(domains)]
    priors = [(sizes.get(d, 0) + 1) / (total + len(domains)) for d in domains]
    return staged(every.join(counts, "bucket", "left").select("bucket", *logs), "domain-model"), priors


def domain_probabilities(docs: DataFrame, model: DataFrame, priors: list[float]) -> DataFrame:
    """(doc_id, tokens, p_0, p_1, ...) for every doc_id of ``docs`` (doc_id, text).

    The evidence of a longer text is scaled down to that of ``EVIDENCE_WORDS``
    words, which keeps mixed documents between their domains.  A document
    without words has the priors and no tokens.  Rows that share a doc_id, also
    a NULL one, count as one document.
    """
    n = len(priors)
    # The model's size is fixed, so every task gets a copy.  Sums are formed before anything is shuffled.
    scored = (_word_buckets(docs, "doc_id").join(F.broadcast(model), "bucket").groupBy("doc_id")
              .agg(F.count(F.lit(1)).alias("tokens"), *[F.sum(f"log_{k}").alias(f"log_{k}") for k in range(n)]))
    empty = docs.select("doc_id").distinct().select("doc_id", F.lit(0).cast("long").alias("tokens"),
                                                    *[F.lit(0.0).alias(f"log_{k}") for k in range(n)])
    merged = scored.unionByName(empty).groupBy("doc_id").agg(
        F.sum("tokens").alias("tokens"), *[F.sum(f"log_{k}").alias(f"log_{k}") for k in range(n)])
    weight = F.least(F.lit(1.0), F.lit(float(EVIDENCE_WORDS)) / F.greatest("tokens", F.lit(1)))
    logs = [F.log(F.lit(p)) + F.col(f"log_{k}") * weight for k, p in enumerate(priors)]
    merged = merged.select("doc_id", "tokens", *[x.alias(f"log_{k}") for k, x in enumerate(logs)])
    top = F.greatest(*[F.col(f"log_{k}") for k in range(n)]) if n > 1 else F.col("log_0")
    parts = merged.select("doc_id", "tokens", *[F.exp(F.col(f"log_{k}") - top).alias(f"e_{k}") for k in range(n)])
    whole = sum((F.col(f"e_{k}") for k in range(1, n)), F.col("e_0"))
    return parts.select("doc_id", "tokens", *[(F.col(f"e_{k}") / whole).alias(f"p_{k}") for k in range(n)])


def _after(steps: list[tuple[list[float], float]]) -> Column:
    """(rate, ahead) after these steps of slopes and momentum: the rate, and the point from which the next step starts."""
    state = F.struct("rate", "ahead")
    if not steps:
        return state

    def step(now: Column, move: Column) -> Column:
        slope = sum((F.col(f"p_{k}") * move["slopes"][k] for k in range(1, len(steps[0][0]))), F.col("p_0") * move["slopes"][0])
        rate = F.greatest(F.lit(0.0), now["ahead"] - slope)
        return F.struct(rate.alias("rate"), (rate + move["momentum"] * (rate - now["rate"])).alias("ahead"))

    moves = F.array(*[F.struct(F.array(*map(F.lit, slopes)).alias("slopes"), F.lit(momentum).alias("momentum")) for slopes, momentum in steps])
    return F.aggregate(moves, state, step)


def _descend(soft: DataFrame, wanted: list[float]) -> DataFrame:
    """``soft`` (tokens, p_0, p_1, ...) with the rate that brings each domain to its wanted share of all tokens."""
    n = len(wanted)
    soft, steps = soft.withColumn("rate", F.lit(1.0)).withColumn("ahead", F.lit(1.0)), []
    present, squares, momentum_steps = None, [], 0
    for _ in range(MOST_STEPS):
        sums = soft.withColumn("now", _after(steps)).agg(
            F.sum("tokens"), *[F.sum(F.col("tokens") * F.col(f"p_{k}") * F.col(f"now.{at}")) for at in ("rate", "ahead") for k in range(n)]).first()
        shares = [(value or 0.0) / (sums[0] or 1) for value in sums[1:]]
        now, ahead = shares[:n], shares[n:]
        present = present or [max(share, 1e-6) for share in now]
        squares.append(sum((a - b) ** 2 / s for a, b, s in zip(now, wanted, present)))
        if max(abs(a - b) for a, b in zip(now, wanted)) <= TOLERANCE or (
                len(squares) > STALLED_STEPS and squares[-1 - STALLED_STEPS] - squares[-1] < 1e-3 * squares[-1]):
            break
        if len(squares) > 1 and squares[-1] > squares[-2]:  # start again from the rates themselves
            momentum_steps, ahead = 0, now
            soft, steps = soft.withColumn("now", _after(steps)["rate"]).drop("rate", "ahead").select(
                "*", F.col("now").alias("rate"), F.col("now").alias("ahead")).drop("now"), []
        if len(steps) == KEPT_STEPS:
            soft = soft.withColumn("now", _after(steps)).drop("rate", "ahead").select("*", "now.*").drop("now")
            soft, steps = staged(soft, "domain-rates"), []
        momentum_steps += 1
        steps.append(([(a - b) / s for a, b, s in zip(ahead, wanted, present)], (momentum_steps - 1) / (momentum_steps + 2)))
    else:
        warnings.warn(f"domain shares are still off by up to {max(abs(a - b) for a, b in zip(now, wanted)):.4f}", stacklevel=3)
    return soft.withColumn("rate", _after(steps)["rate"]).drop("ahead")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The rate of every document, for domain weights ``targets``.

    ``docs`` has doc_id and text; ``labelled`` has doc_id, text and domain.
    Returns (doc_id, tokens, probabilities, rate, copies): ``probabilities``
    maps each domain to the document's share in it; ``copies`` is the rate
    rounded up or down by a hash of doc_id, so that copies meet the targets as
    the rates do.  Targets are scaled to add up to 1.  A domain that no
    document belongs to cannot be raised; the others then come as close as the
    squares allow.
    """
    domains = sorted(targets)
    wanted = [targets[d] / sum(targets.values()) for d in domains]
    model, priors = train_domains(labelled, domains)
    soft = staged(domain_probabilities(docs, model, priors), "domain-probabilities")

    rated = _descend(soft, wanted)
    even = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    probabilities = F.map_from_arrays(F.array(*map(F.lit, domains)),
                                      F.array(*[F.col(f"p_{k}") for k in range(len(domains))]))
    return rated.select("doc_id", "tokens", probabilities.alias("probabilities"), "rate").withColumn(
        "copies", F.floor(F.col("rate") + even))


def mixed(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as its document's ``copies`` say, all columns kept."""
    copies = rates.select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[docs[c] for c in docs.columns]))
