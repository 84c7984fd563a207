"""Intent classification and fallback topic clustering for customer utterances."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    Normalizer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract_all,
    split,
)

from chatledger.functions.text import fold
from chatledger.functions.times import as_utc
from chatledger.functions.turns import is_fallback
from chatledger.reports.content import extract_utterances
from chatledger.reports.exchanges import pair_exchanges
from chatledger.runtime import Scratch

HASHED_FEATURES = 2**14
UTTERANCES_PER_TASK = 20_000


def tokens(normalized_text: Column) -> Column:
    """Split normalised text into words and character trigrams; the trigrams add typo tolerance."""
    padded = concat(lit(" "), normalized_text, lit(" "))
    trigrams = regexp_extract_all(padded, lit("(?s)(?=(...))."), 1)
    return concat(split(normalized_text, " "), trigrams)


def suggest_intents(
    scratch: Scratch,
    logs: DataFrame,
    train_before: datetime,
    features: int = HASHED_FEATURES,
) -> DataFrame:
    """Fit naive Bayes on exchanges before `train_before` and predict intents for the rest.

    Tokens are hashed into `features` buckets regardless of vocabulary size. The model is sent to
    every task and takes eight bytes per feature per intent (128 KB per intent by default).
    """
    is_train = col("is_earlier") & ~col("is_fallback")
    exchanges, metrics = scratch.keep_and_measure(
        pair_exchanges(logs)
        .filter((col("utterance") != "") & (col("intent") != ""))
        .select(
            "session",
            "request_id",
            "intent",
            is_fallback().alias("is_fallback"),
            (col("asked_at") < as_utc(train_before)).alias("is_earlier"),
            fold(col("utterance")).alias("utterance"),
        ),
        examples=count_if(is_train),
    )
    scored = exchanges.filter(~col("is_earlier"))
    if metrics["examples"]:
        train_df = _with_tokens(
            exchanges.filter(is_train).groupBy("utterance", "intent").count()
        )
        stages = [
            StringIndexer(
                inputCol="intent",
                outputCol="label",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            _hashed(features),
            # Normalise to unit length so that one long utterance cannot outweigh many short ones.
            Normalizer(inputCol="counts", outputCol="features"),
            NaiveBayes(smoothing=0.001, weightCol="count"),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="suggested_intent",
            labels=model.stages[0].labels,
        )
        scored = label_decoder.transform(
            model.transform(_with_tokens(scored))
        ).withColumn("confidence", array_max(vector_to_array("probability")))
    else:
        scored = scored.selectExpr(
            "*", "string(null) suggested_intent", "double(null) confidence"
        )
    return scored.select(
        "session",
        "request_id",
        "intent",
        "is_fallback",
        "suggested_intent",
        "confidence",
    )


def cluster_fallback_utterances(
    scratch: Scratch, lines: DataFrame, num_topics: int = 12, seed: int = 1
) -> DataFrame:
    """Cluster distinct utterances that triggered a fallback into topics using spherical k-means."""
    texts, metrics = scratch.keep_and_measure(
        extract_utterances(lines.filter("fallback_trigger"))
        .groupBy("utterance")
        .agg(count("*").alias("line_count")),
        texts=count("*"),
    )
    if metrics["texts"] < 2:
        return texts.withColumn("topic", lit(0).cast("bigint"))
    # K-means initialisation samples each partition, so fix the partitioning for reproducibility.
    num_partitions = metrics["texts"] // UTTERANCES_PER_TASK + 1
    texts = texts.repartition(num_partitions, "utterance").sortWithinPartitions(
        "utterance"
    )
    term_counts = _hashed(HASHED_FEATURES).transform(_with_tokens(texts))
    # Give tokens found in every text a small weight; cosine distance is undefined for zero vectors.
    idf_weights = IDF(inputCol="counts").fit(term_counts).idf + 0.01
    scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    tfidf = scaler.transform(term_counts)
    model = KMeans(k=num_topics, distanceMeasure="cosine", seed=seed).fit(tfidf)
    return model.transform(tfidf).select(
        "utterance", "line_count", col("prediction").cast("bigint").alias("topic")
    )


def _with_tokens(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tokens", tokens(col("utterance")))


def _hashed(features: int) -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=features, binary=True
    )
