"""Text features and the news section classifier.

Tokens are the distinct lower-case ``[a-z0-9]+`` runs of a text without stop
words (built-in array functions).  Stems and the network's classes come from
vectorised Arrow UDFs.  TF-IDF follows the smooth formula
``idf = ln((1 + n) / (1 + df)) + 1`` fitted on training rows only, with rows
scaled to unit length.  The fitted stages form one ``PipelineModel`` that is
saved and reloaded as a whole.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, IDF, Normalizer, SQLTransformer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tessera.functions import word_tokens
from tessera.functions.porter import stem
from tessera.functions.stopwords import ENGLISH_STOP_WORDS
from tessera.operators.network import fit_network
from tessera.operators.skew import heavy_keys, salted_join
from tessera.session import ship_package


@F.arrow_udf(ArrayType(StringType()))
def porter_stems(tokens: pa.Array) -> pa.Array:
    """Porter stem of every token, in token order; equal stems are kept.

    Only the different tokens of a batch become Python strings; all others stay in Arrow's memory.
    """
    words = tokens.flatten().dictionary_encode()
    stems = pa.array([None if word is None else stem(word) for word in words.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())
    begin = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pa.ListArray.from_arrays(begin, stems.take(words.indices), mask=tokens.is_null())


def tokenize(df: DataFrame, text_col: str = "text", out_col: str = "tokens",
             stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Adds the distinct tokens of ``text_col`` without ``stop_words``."""
    return df.withColumn(out_col, word_tokens(F.col(text_col), stop_words))


def stem_tokens(df: DataFrame, tokens_col: str = "tokens", out_col: str = "stems") -> DataFrame:
    """Adds the Porter stems of ``tokens_col``, one per token."""
    ship_package(df.sparkSession)
    return df.withColumn(out_col, porter_stems(F.col(tokens_col)))


def tfidf_weights(docs: DataFrame, keys: Sequence[str], terms_col: str, is_train: Column) -> DataFrame:
    """Long-form TF-IDF: ``*keys, term, weight`` for each row and vocabulary term it holds.

    Terms of a row are distinct.  The vocabulary and document frequencies come
    from rows where ``is_train`` holds; other terms are ignored.  Weights of a
    row are ``idf`` scaled to unit length.
    """
    train = docs.where(is_train)
    n = train.select(F.count("*").cast("double")).scalar()
    df_counts = train.select(F.explode(terms_col).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = df_counts.select("term", "df", (F.log((F.lit(1.0) + n) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    # Terms in more than 1/256 of all term occurrences are spread over several tasks.
    common = heavy_keys(idf, ["term"], "df")
    doc_terms = docs.select(*keys, F.explode(terms_col).alias("term"))
    terms = salted_join(doc_terms, idf.drop("df"), ["term"], common, salt_by=list(keys))
    norm = F.sqrt(F.sum(F.col("idf") * F.col("idf")).over(Window.partitionBy(*keys)))
    return terms.select(*keys, "term", (F.col("idf") / norm).alias("weight"))


class TextStems(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: text column to its stemmed distinct tokens."""

    stopWords = Param(Params._dummy(), "stopWords", "words removed before stemming",
                      typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "stems",
                 stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="stems", stopWords=list(ENGLISH_STOP_WORDS))
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        ship_package(df.sparkSession)
        tokens = word_tokens(F.col(self.getInputCol()), self.getOrDefault(self.stopWords))
        return df.withColumn(self.getOutputCol(), porter_stems(tokens))


CLASSIFIERS = ("mlp", "logistic", "bayes")


def fit_tfidf(train: DataFrame, terms_col: str = "stems") -> list[Transformer]:
    """Fitted stages turning ``terms_col`` into unit-length TF-IDF ``features``.

    The vocabulary holds every distinct term of ``train``.
    Term counts come from ``CountVectorizer``; Spark's IDF is ``ln((1+n)/(1+df))``,
    so the fitted vector plus one scales the counts, then rows are normalised.
    """
    terms = train.select(F.explode(terms_col).alias("term")).distinct().count()
    counts = CountVectorizer(inputCol=terms_col, outputCol="tf", vocabSize=max(1, terms), minDF=1.0).fit(train)
    idf = IDF(inputCol="tf", outputCol="idf_tf").fit(counts.transform(train)).idf.toArray()
    scale = ElementwiseProduct(inputCol="tf", outputCol="tfidf", scalingVec=DenseVector(idf + 1.0))
    norm = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
    return [counts, scale, norm]


def fit_text_classifier(train: DataFrame, algorithm: str = "mlp", hidden: int = 100,
                        max_iter: int = 100, seed: int = 0) -> PipelineModel:
    """Fit stems, TF-IDF and a classifier on ``train`` (``text, label``).

    ``mlp`` is a network with one hidden layer of logistic units; ``logistic``
    is multinomial logistic regression, the same without that layer; ``bayes`` is multinomial naive Bayes.
    The vocabulary keeps every stem of the training rows.  Classes are the labels
    present in ``train`` (one row per class reaches the driver), so every
    prediction is a label seen in training.  The iterative solvers warn when they
    stop at ``max_iter`` before they have converged.
    """
    if algorithm not in CLASSIFIERS:
        raise ValueError(f"algorithm must be one of {CLASSIFIERS}")
    labels = sorted(int(r[0]) for r in train.select("label").distinct().collect())
    class_index = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label")) - 1
    stems = TextStems(inputCol="text", outputCol="stems")
    # Stemming runs in Python once; the iterative solvers then read cached vectors.
    stemmed = stems.transform(train.select("text", class_index.cast("double").alias("class"))).cache()
    tfidf = fit_tfidf(stemmed, "stems")
    features = PipelineModel(stages=tfidf).transform(stemmed).select("features", "class").cache()
    converged = True
    if algorithm == "bayes":
        model = NaiveBayes(modelType="multinomial", labelCol="class", predictionCol="class_index").fit(features)
    else:
        model, converged = fit_network(features, hidden if algorithm == "mlp" else 0, len(labels), max_iter, seed)
    if not converged:
        warnings.warn(f"the {algorithm} classifier stopped at {max_iter} steps before converging", stacklevel=2)
    features.unpersist()
    stemmed.unpersist()
    to_label = SQLTransformer(statement=(
        "SELECT *, element_at(array(" + ", ".join(str(v) for v in labels) + "), "
        "CAST(class_index AS INT) + 1) AS prediction FROM __THIS__"))
    return PipelineModel(stages=[stems, *tfidf, model, to_label])


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with an integer ``prediction`` from a fitted text classifier."""
    scored = model.transform(df)
    return scored.withColumn("prediction", F.col("prediction").cast("int")).drop(
        "stems", "tf", "tfidf", "features", "rawPrediction", "probability", "class_index"
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n, accuracy``: share of rows whose prediction equals the label."""
    hit = (F.col("label") == F.col("prediction")).cast("double")
    grouped = scored.groupBy(*by) if by else scored
    return grouped.agg(F.count("*").alias("n"), F.avg(hit).alias("accuracy"))

