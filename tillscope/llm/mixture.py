"""Mixing a corpus to target domain weights by soft membership.

A classifier trained on labelled documents gives every document a probability
for each domain. Document rates (how often a document should be read) are then
fitted so that the expected token totals of the domains meet their targets: a
least-squares problem over all documents, with rates between zero and a limit.
Documents that mostly belong to a domain with a target of zero are left out
altogether. Projected gradient descent solves it on the cluster: each step needs
one aggregation, and a document's rate follows from its probabilities and the
steps' few residuals. It starts from rate one for all, so of the many rates that
meet the targets it finds some that change little.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import Scratch, free_name

DOMAINS = ("good", "poor", "toxic")
# Share of tokens each domain should have.
TARGET_WEIGHTS = {"good": 0.87, "poor": 0.13, "toxic": 0.0}
# The classifier is fitted on at most this many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 12_000
# It looks at whether a text has each of the most common words of those documents.
MAX_WORDS = 1 << 14
MIN_DOCUMENTS = 20
# The descent ends when a step moves no domain by more than this share of the corpus.
MAX_STEPS = 40
TOLERANCE = 1e-4


def label_domain() -> Column:
    """Index in ``DOMAINS`` for a row of the labels table."""
    return F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 1, 0.0).otherwise(1.0)


def _words(text: str = "text") -> Column:
    """Lower-case tokens: runs of characters between white space and sentence marks."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r.,;:]+"), "")


def train(docs: DataFrame, labels: DataFrame, min_documents: int = MIN_DOCUMENTS) -> PipelineModel | None:
    """The domain classifier, or None where the labelled documents know fewer than two domains or share no words."""
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = sample.select("doc_id", label_domain().alias("domain"))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(_words().alias("words"), "domain")
    common = rows.select(F.explode(F.array_distinct("words")).alias("word"), "domain").groupBy("word").count()
    if rows.select("domain").distinct().count() < 2 or not common.where(F.col("count") >= min_documents).head(1):
        return None
    stages = [
        CountVectorizer(
            binary=True, minDF=min_documents, vocabSize=MAX_WORDS, inputCol="words", outputCol="features"
        ),
        LogisticRegression(family="multinomial", labelCol="domain", maxIter=30, regParam=1e-3, standardization=False),
    ]
    return Pipeline(stages=stages).fit(rows)


def memberships(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(doc_id, n_tokens, domains): tokens of the whole text, and a probability for each domain.

    Without a model every document counts as ``good``.
    """
    rows = docs.select("doc_id", _words().alias("words"))
    if model is None:
        certain = F.array(*[F.lit(1.0 if d == 0 else 0.0) for d in range(len(DOMAINS))])
        return rows.select("doc_id", F.size("words").cast("bigint").alias("n_tokens"), certain.alias("domains"))
    found = vector_to_array("probability")
    # A domain that the training sample lacks at the end of the list has no entry.
    padded = F.array(*[F.coalesce(F.get(found, d), F.lit(0.0)) for d in range(len(DOMAINS))])
    return model.transform(rows).select("doc_id", F.size("words").cast("bigint").alias("n_tokens"), padded.alias("domains"))


def fit_rates(members: DataFrame, weights: dict[str, float] = TARGET_WEIGHTS, max_rate: float = 1.0) -> Column:
    """The fitted rate as an expression over ``members`` (columns n_tokens and domains).

    The targets are sized so that the first domain keeps all of its tokens; the
    others shrink or grow around it. A target of zero is a constraint: documents
    that belong to such domains by more than half have rate zero, and the first
    domain's target counts the tokens of the others only. Documents without
    tokens keep rate one, as do all that may stay when the first domain has no
    tokens among them.
    """
    tokens = F.col("n_tokens").cast("double")
    share = [F.col("domains")[d] for d in range(len(DOMAINS))]
    wanted = [weights[d] for d in DOMAINS]
    unwanted = reduce(Column.__add__, [s for s, w in zip(share, wanted) if w == 0], F.lit(0.0)) > 0.5

    def final(rate: Column) -> Column:
        return F.when(F.col("n_tokens") <= 0, 1.0).when(unwanted, 0.0).otherwise(rate)

    totals = list(members.agg(*[F.sum(tokens * s) for s in share]).first())
    free = members.where(~unwanted)
    reached = list(free.agg(*[F.sum(tokens * s) for s in share]).first())
    corpus = sum(t or 0.0 for t in totals)
    if not reached[0]:
        return final(F.lit(1.0))
    targets = [w * reached[0] / wanted[0] for w in wanted]
    scale = [max(t, 1e-6 * corpus) for t in totals]

    rate = F.lit(1.0)
    for _ in range(MAX_STEPS):
        residuals = [(r - t) / s for r, t, s in zip(reached, targets, scale)]
        slope = reduce(Column.__add__, [s * r for s, r in zip(share, residuals)])
        rate = F.greatest(F.lit(0.0), F.least(F.lit(float(max_rate)), rate - slope))
        before, reached = reached, list(free.agg(*[F.sum(tokens * s * rate) for s in share]).first())
        if all(abs(a - b) <= TOLERANCE * corpus for a, b in zip(before, reached)):
            break
    return final(rate)


def document_rates(docs: DataFrame, labels: DataFrame, max_rate: float = 2.0) -> DataFrame:
    """(doc_id, n_tokens, good, poor, toxic, rate) for every document."""
    scratch = Scratch(docs.sparkSession, "mixture")
    members = scratch.store(memberships(docs, train(docs, labels)))
    domains = [F.col("domains")[d].alias(name) for d, name in enumerate(DOMAINS)]
    return members.select("doc_id", "n_tokens", *domains, fit_rates(members, max_rate=max_rate).alias("rate"))


def draw_mixture(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` thinned to the target weights, without repeating any: columns unchanged.

    A document stays with the probability of its rate, drawn from a hash of
    its id and text, so a rerun draws the same ones.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    model = train(docs, labels)
    rates = scratch.store(memberships(docs.select(draw_key().alias("doc_id"), "text"), model))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 20)) / float(1 << 20)
    gone = rates.where(chance >= fit_rates(rates)).select("doc_id").distinct()
    key = free_name(docs, "drawn")
    return docs.withColumn(key, draw_key()).join(gone, F.col(key) == gone["doc_id"], "left_anti").select(docs.columns)


def draw_key() -> Column:
    return F.xxhash64("doc_id", "text")
