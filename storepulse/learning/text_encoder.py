"""A text encoder trained on the catalog using latent semantic analysis (Deerwester et al., 1990).

Words that tend to describe the same products get similar vectors, so a search also finds near-synonyms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_empty
from storepulse.functions.text import words
from storepulse.operators.frames import sum_matrices
from storepulse.operators.kernels import (
    to_list_array,
    to_matrix,
    embed_word_lists,
    word_moments,
)
from storepulse.sources.schemas import VECTOR
from storepulse.sources.sinks import KeyedTable

EMBEDDING_DIM = 64
# Number of hash buckets (terms). Each word is hashed twice, so words that collide on one term still differ in the
# other. The factorised matrix has about this many rows and columns at most, regardless of vocabulary size.
_MAX_TERMS = 2047


@dataclass(frozen=True)
class TextEncoder:
    """``terms`` holds each hashed ``word`` with its ``weight`` and ``vector``. Row 0 is '', a bias in every text."""

    terms: pa.Table

    @classmethod
    def fit(
        cls, texts: DataFrame, column: str, dimensions: int = EMBEDDING_DIM
    ) -> TextEncoder:
        """Fit on all ``texts`` in two passes: one counts terms, the other sums their co-occurrence matrix."""
        tokens = texts.select(_hash_terms(column).alias("words"))
        doc_terms = tokens.select(
            F.explode(F.array_union("words", F.array(F.lit("")))).alias("word")
        )
        doc_freqs = (
            doc_terms.groupBy("word").count().orderBy(F.desc("count"), "word").toArrow()
        )
        if not len(doc_freqs):
            doc_freqs = pa.table({"word": [""], "count": [1]})
        vocabulary = doc_freqs["word"].combine_chunks()
        counts = doc_freqs["count"].to_numpy()
        weights = np.log((counts[0] + 1) / (counts + 1))
        sums = sum_matrices(
            tokens, partial(word_moments, known=vocabulary, weights=weights)
        )
        vectors = _compute_principal_components(
            sums / counts[0] if len(sums) else np.ones((1, 1)), dimensions
        )
        return cls(
            pa.table(
                {
                    "word": vocabulary,
                    "weight": weights,
                    "vector": to_list_array(vectors),
                }
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextEncoder:
        """Load an encoder written to ``path`` by ``save``."""
        return cls(
            KeyedTable(spark, path)
            .read()
            .toArrow()
            .sort_by("position")
            .drop_columns("position")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder as a table, so that queries can later be embedded in the same space."""
        indexed_terms = self.terms.append_column(
            "position", pa.array(np.arange(len(self.terms)))
        )
        KeyedTable(spark, path).replace(
            spark.createDataFrame(indexed_terms).coalesce(1)
        )

    def __call__(self, df: DataFrame, column: str) -> DataFrame:
        """Add an ``embedding`` column holding the unit vector for the text in ``column``."""
        vocabulary = self.terms["word"].combine_chunks()
        weights = self.terms["weight"].to_numpy()
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (vocabulary, weights, to_matrix(self.terms["vector"]))
        )

        def embed(term_lists: pa.Array) -> pa.Array:
            return embed_word_lists(term_lists, *broadcast_model.value)

        return df.withColumn(
            "embedding", F.arrow_udf(embed, VECTOR)(_hash_terms(column))
        )


def _hash_terms(column: str) -> Column:
    def hash_word(word: Column) -> Column:
        return F.array(
            *[
                F.pmod(F.xxhash64(F.lit(seed), word), F.lit(_MAX_TERMS)).cast("string")
                for seed in (0, 1)
            ]
        )

    return F.flatten(F.transform(words(null_to_empty(column)), hash_word))


def _compute_principal_components(moments: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute word vectors by PCA from the second-moment matrix of term weights, whose first row holds the means."""
    mean = moments[0]
    variances, eigenvectors = np.linalg.eigh(moments - np.outer(mean, mean))
    # Scale each component by its standard deviation so that common topics outweigh noise from rare words.
    top_components = (eigenvectors * np.sqrt(np.maximum(variances, 0)))[:, ::-1][
        :, :dimensions
    ]
    vectors = np.pad(
        top_components, ((0, 0), (0, dimensions - top_components.shape[1]))
    )
    vectors[0] = -mean[1:] @ vectors[1:]
    return vectors
