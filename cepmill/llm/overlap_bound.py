"""Exact, linear-time pruning of candidate pairs that share only boilerplate.

Suppose a document has n shingles, of which s also occur in another component. The overlap of two
documents from different components is at most (s1 + s2) / 2, while a Jaccard similarity of t
requires an overlap of (n1 + n2) t / (1 + t). At least one of the two must therefore satisfy
(1 + t) s >= 2 t n. A document below this bound is called distinctive, and pairs of distinctive
documents can be skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cepmill.llm import arrays
from cepmill.llm.odd_sketches import ShingleSets
from cepmill.llm.words import LOWER_CASE, TokenizedTexts
from cepmill.scratch import materialize
from cepmill.skew.joins import salted_join

_SHINGLES_SCHEMA = "doc_id long, component long, n_shingles long, shingle long"


def find_distinctive_documents(
    docs: DataFrame, shingle: int, threshold: Fraction
) -> DataFrame:
    """Return the `doc_id` of each distinctive document in `docs` (doc_id, component, text).

    Shingles are counted by hash. A document may be omitted because of a hash collision or because
    it shares no shingles at all. This adds comparisons but never causes a missed match.
    """
    shingles = docs.mapInArrow(
        partial(_explode_shingles, size=shingle), _SHINGLES_SCHEMA
    )
    spans_components = F.min("component") != F.max("component")
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("count"), spans_components.alias("crosses")
    )
    shared_shingles = materialize(counts.filter("crosses").drop("crosses"))
    overlap_counts = (
        salted_join(
            shingles.drop("component"),
            shared_shingles,
            ["shingle"],
            "left_semi",
            shared_shingles,
        )
        .groupBy("doc_id", "n_shingles")
        .count()
    )
    min_ratio = 2 * threshold / (1 + threshold)
    is_distinctive = (
        col("count") * min_ratio.denominator < col("n_shingles") * min_ratio.numerator
    )
    return materialize(overlap_counts.filter(is_distinctive).select("doc_id"))


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        sets = ShingleSets.of(TokenizedTexts.of(chunk["text"], LOWER_CASE), size)
        sizes = sets.sizes()
        yield pa.record_batch(
            {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), sizes),
                "component": np.repeat(chunk["component"].to_numpy(), sizes),
                "n_shingles": np.repeat(sizes, sizes),
                "shingle": sets.hashes[sets.members].view(np.int64),
            }
        )
