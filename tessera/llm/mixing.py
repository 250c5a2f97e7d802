"""Choose how much of each document to train on, so that domains reach target shares of the tokens.

A document needn't belong to one domain: a classifier trained on all labelled documents gives each one
its probability for every domain. Projected gradient descent then fits a rate of at least 0 for
every document, such that the expected tokens of each domain meet their target by least squares.
The driver sees one number per domain and step; rates follow from them wherever they are needed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.patterns import WORD_OR_PUNCTUATION
from tessera.llm.tables import few, own_columns, saved, unused_name

DOMAINS = ["clean", "low_quality", "toxic"]
#: Target shares of the tokens.
WEIGHTS = {"clean": 0.98, "low_quality": 0.015, "toxic": 0.005}
FEATURES = 1 << 15
STEPS = 30
#: Rates this close below 1 count as 1, since posteriors are never exactly 1 and clean text is to stay.
NEAR_ONE = 0.05


def _features(texts: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_OR_PUNCTUATION), F.lit(0))
    worded = texts.withColumn("words", F.coalesce(words, F.array().cast("array<string>")))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(worded)
    return hashed.withColumn("n_tokens", F.size("words").cast("bigint")).drop("words", "text")


def domain_posteriors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``posteriors``, the chances of :data:`DOMAINS` in their order.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) names the domain of some documents. Without labels
    of at least two domains, every document counts as clean.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    label = F.when(F.col("toxic") == 1, 2.0).when(F.col("quality") == 0, 1.0).when(F.col("quality") == 1, 0.0)
    known = labels.select("doc_id", label.alias("label")).where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    known = saved(known, "known")
    # Hashed words take a fraction of the texts' room, on disk and where many labels need a shuffle.
    features = saved(_features(texts), "features")
    training = saved(features.join(few(known), "doc_id").select("label", "features"), "labelled", known.count())
    if training.select("label").distinct().count() < 2:
        return features.select("doc_id", "n_tokens", F.array(F.lit(1.0), F.lit(0.0), F.lit(0.0)).alias("posteriors"))
    model = LogisticRegression(regParam=2e-3, maxIter=60, family="multinomial").fit(training)
    chances = vector_to_array("probability")
    filled = F.array(*(F.coalesce(F.get(chances, F.lit(k)), F.lit(0.0)) for k in range(len(DOMAINS))))
    return model.transform(features).select("doc_id", "n_tokens", filled.alias("posteriors"))


def fit_rates(posteriors: DataFrame, weights: dict[str, float]) -> Column:
    """A column with each document's rate, for any table that has ``posteriors``.

    The domain of the largest weight is taken whole, and the others in proportion to it. A domain with
    fewer tokens than that is taken whole as well, never repeated.
    """
    def totals(rate: Column) -> list[float]:
        sums = [F.coalesce(F.sum(rate * F.col("n_tokens") * F.get("posteriors", F.lit(k))), F.lit(0.0)) for k in range(len(DOMAINS))]
        return list(posteriors.agg(*(s.alias(d) for s, d in zip(sums, DOMAINS))).first())

    held = totals(F.lit(1.0))
    share = [weights.get(d, 0.0) for d in DOMAINS]
    weight, most = max(zip(share, held))
    total = most / weight if weight > 0 else 0.0
    target, rate = [min(total * w, h) for w, h in zip(share, held)], F.lit(1.0)
    for _ in range(STEPS):
        missing = [(t - s) / h if h > 0 else 0.0 for t, s, h in zip(target, totals(rate), held)]
        if all(abs(m) * h <= 1e-3 * total for m, h in zip(missing, held)):
            break
        rate = F.greatest(F.lit(0.0), rate + sum((F.get("posteriors", F.lit(k)) * m for k, m in enumerate(missing)), F.lit(0.0)))
    return rate


def document_rates(documents: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``, the whole number of times to take the document.

    A rate's fraction is decided by a hash of ``doc_id``, so the same document always gets the same
    answer. A null or empty text has no tokens; it gets a rate like any other document.
    """
    found = saved(domain_posteriors(documents, labels), "posteriors")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    rated = found.withColumn("rate", fit_rates(found, weights))
    whole = F.floor("rate")
    chance = F.when(F.col("rate").between(1 - NEAR_ONE, 1), 1.0 - whole).otherwise(F.col("rate") - whole)
    return rated.withColumn("copies", (whole + (draw < chance).cast("int")).cast("int"))


def mix_documents(documents: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The documents as often as :func:`document_rates` says, with their columns. Rows of equal id share the highest number."""
    key, copies = unused_name(documents, "_id"), unused_name(documents, "_copies")
    taken = document_rates(documents, labels, weights).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(copies)).where(F.col(copies) > 0)
    joined = documents.join(taken, F.col("doc_id").eqNullSafe(F.col(key)))
    repeated = joined.select(*own_columns(documents), F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copies))
    return repeated.drop(copies)


def corpus_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's domain chances and its rate in a corpus of mostly clean text."""
    return document_rates(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
