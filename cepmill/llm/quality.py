"""Score document quality with an additive model over full-text statistics."""

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from cepmill.llm import arrays
from cepmill.llm.additive_model import AdditiveModel
from cepmill.llm.corpus import prepare_texts
from cepmill.llm.words import LOWER_CASE, TokenizedTexts

# Maps each character class to its byte values.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\v\f\r",
    "line_breaks": b"\n",
    "full_stops": b".",
    "exclamations": b"!?",
    "punctuation": b",;:'\"()-",
    "symbols": b"#$%&*+=@^_`~",
    "markup": b"/<>[\\]{|}",
    "beyond_ascii": bytes(range(128, 256)),
}
# Word n-gram sizes used for the repetition features.
_NGRAM_SIZES = (1, 2, 5)

FEATURES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "doubled_words",
    *(
        f"{name}_{size}"
        for size in _NGRAM_SIZES
        for name in ("repeated", "most_frequent")
    ),
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000
) -> AdditiveModel:
    """Fit a model over `FEATURES` to `labels` (doc_id, quality), where quality is 0 or 1.

    Samples at most `sample_rows` labelled documents by id hash. Features are extracted on the
    executors, so the text is never collected to the driver. Labels that are null, non-binary,
    conflicting or have no matching document are ignored.
    """
    texts = prepare_texts(docs)
    typed_labels = labels.select(
        col("doc_id").cast("long"), col("quality").try_cast("double")
    )
    sample = (
        typed_labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
    )
    schema = "doc_id long, quality double, features binary"
    examples = texts.join(broadcast(sample), "doc_id").mapInArrow(
        _featurize_examples, schema
    )
    table = examples.toArrow().sort_by("doc_id")
    features = arrays.to_byte_buffer(table["features"].combine_chunks())[0].view(
        np.float64
    )
    return AdditiveModel.fit(
        features.reshape(-1, len(FEATURES)), table["quality"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id`, `score` (probability of good quality) and `predicted` (0 or 1) per document.

    A score of exactly 0.5 predicts 1. Null and empty texts have all-zero features and get the same
    score. Rows with a null id are dropped, ids are deduplicated, and other columns are ignored.
    """
    scores = prepare_texts(docs).mapInArrow(
        partial(_score_batches, model=model), "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All except the word count are ratios or means."""
    words = TokenizedTexts.of(texts, LOWER_CASE)
    lengths = words.lengths()
    hashes = words.hashes()
    rows = words.rows()
    repeats_previous = np.ones(len(words), bool)
    repeats_previous[arrays.run_starts(hashes, rows)] = False
    word_features = lengths, lengths <= 3, lengths >= 15, repeats_previous
    totals = [arrays.range_sums(values, words.bounds) for values in word_features]
    for size in _NGRAM_SIZES:
        starts = words.window_starts(size)
        ngram_hashes = reduce(
            arrays.combine, (hashes[starts + offset] for offset in range(size))
        )
        totals += _repetition_features(ngram_hashes, rows[starts], len(texts))
    ratios = np.column_stack(totals) / np.maximum(words.counts(), 1)[:, None]
    return np.column_stack([_character_class_ratios(texts), words.counts(), ratios])


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    n_classes = len(_CHARACTER_CLASSES) + 1
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = arrays.to_byte_buffer(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, np.diff(offsets))
    bin_indices += np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, :-1] / np.maximum(np.diff(offsets), 1)[:, None]


def _repetition_features(
    ngram_hashes: np.ndarray, rows: np.ndarray, size: int
) -> list[np.ndarray]:
    """Count each text's total n-gram repeats and the repeats of its most frequent n-gram."""
    packed_keys = np.sort(rows << 40 | (ngram_hashes >> 24).view(np.int64))
    run_starts = arrays.run_starts(packed_keys)
    repeats = np.diff(run_starts, append=len(packed_keys)) - 1
    run_rows = packed_keys[run_starts] >> 40
    max_repeats = np.zeros(size, np.int64)
    np.maximum.at(max_repeats, run_rows, repeats)
    return [np.bincount(run_rows, repeats, size), max_repeats]


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        features = arrays.rows_to_binary(extract_text_features(chunk["text"])).cast(
            pa.binary()
        )
        yield chunk.select(["doc_id", "quality"]).append_column("features", features)


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: AdditiveModel
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.iter_chunks(batches):
        scores = model.probabilities(extract_text_features(chunk["text"]))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})
