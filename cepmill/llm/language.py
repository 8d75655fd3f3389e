"""Language identification by cross-parsing.

Each language is modelled by a suffix automaton built from labelled text. A document is parsed into
the longest phrases found in that text, and each phrase costs the bits needed to reference it. This
estimates the cross entropy (Ziv and Merhav, 1993), and the lowest-cost language is predicted.
"""

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from cepmill.llm import arrays
from cepmill.llm.corpus import prepare_texts, exclude_ids
from cepmill.llm.suffix_automaton import (
    build_automaton_edges,
    build_transition_table,
    find_phrase_starts,
)
from cepmill.llm.words import LOWER_LETTERS, SPACE, TokenizedTexts
from cepmill.scratch import materialize
from cepmill.skew.ranking import top_per_key

UNDETERMINED = "und"
_PREDICTIONS_SCHEMA = (
    "doc_id long, lang_pred string, score double, bits_per_byte double"
)
_CHUNK_BYTES = 2 * 2**20


class LanguageModel(NamedTuple):
    """A language label, the size of its training text in bytes, and its suffix automaton."""

    name: str
    size: int
    edges: np.ndarray


def train_language_models(
    docs: DataFrame,
    sample_docs: int = 400,
    sample_bytes: int = 60_000,
    max_languages: int = 250,
) -> list[LanguageModel]:
    """Train one suffix automaton model per `lang` label, sorted by label.

    Each model uses at most `sample_docs` documents, sampled by id hash, with the `sample_bytes`
    budget split evenly among them. Text is taken from the middle of each document, since page
    banners and footers are often in another language. Documents with no label or no letters are
    skipped. To bound model size, more than `max_languages` labels raises a ValueError.
    """
    texts = prepare_texts(docs, col("lang").cast("string"))
    eligible_ids = texts.filter(isnotnull("lang") & _has_letter()).select(
        "doc_id", "lang"
    )
    sampled_ids = _sample_ids_per_language(
        materialize(eligible_ids), sample_docs, max_languages
    )
    sample = texts.drop("lang").join(broadcast(sampled_ids), "doc_id")
    offset = shiftright(greatest(length("text") - sample_bytes, lit(0)), 1)
    excerpt = substr("text", offset + 1, lit(sample_bytes))
    sample = sample.withColumn("text", make_valid_utf8(excerpt))

    def build_model(group: pa.Table) -> pa.Table:
        text = _sample_text_evenly(
            group.sort_by("rank")["text"].combine_chunks(), sample_bytes
        )
        edges = build_automaton_edges(text).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "size": [len(text)], "edges": [edges]}
        )

    automata = sample.groupBy("lang").applyInArrow(
        build_model, "lang string, size long, edges binary"
    )
    return [
        LanguageModel(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in sorted(automata.collect())
        if size
    ]


def identify_languages(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Predict each document's language from the letters of its full text, ignoring case.

    Returns `doc_id`, `lang_pred`, its probability among the languages as `score`, and the cross
    entropy as `bits_per_byte`. Ties go to the first language. Texts that are null or have no
    letters get `und` with score 0, as do all texts if `languages` is empty. Rows are deduplicated
    by id, those with a null id are dropped, and other columns are ignored.
    """
    texts = prepare_texts(docs).withColumn("text", make_valid_utf8("text"))
    flagged = texts.withColumn("has_letter", _has_letter())
    return flagged.mapInArrow(
        partial(_predict, languages=languages), _PREDICTIONS_SCHEMA
    )


def filter_by_language(
    docs: DataFrame,
    languages: list[LanguageModel],
    min_score: float = 0.65,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose language scores at least `min_score` and is in `wanted`, if given.

    If `languages` is empty, no prediction is possible and only texts without letters are dropped.
    """
    if not languages:
        return exclude_ids(docs, prepare_texts(docs).filter(~_has_letter()))
    labels = (
        [language.name for language in languages] if wanted is None else list(wanted)
    )
    is_accepted = col("lang_pred").isin(labels) & (col("score") >= min_score)
    return exclude_ids(docs, identify_languages(docs, languages).filter(~is_accepted))


def _sample_ids_per_language(
    ids: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample up to `size` ids per language, with a `rank`. Ids are downsampled before ranking."""
    counts = ids.groupBy("lang").count()
    if counts.count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    id_hash = xxhash64("doc_id")
    sampled = ids.join(broadcast(counts), "lang").filter(
        pmod(id_hash, col("count")) < size
    )
    return top_per_key(sampled.drop("count"), ["lang"], [id_hash], size)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_text_evenly(texts: pa.Array, max_bytes: int) -> bytes:
    """Sample up to `max_bytes` evenly from the cleaned texts' middles, reusing leftover quota."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), LOWER_LETTERS)
    cleaned = sorted(
        arrays.from_byte_buffer(words.data, words.offsets[words.bounds]).to_pylist(),
        key=len,
    )
    sample = b""
    for i, text in enumerate(cleaned):
        quota = min((max_bytes - len(sample)) // (len(cleaned) - i), len(text))
        offset = (len(text) - quota) // 2
        sample += text[offset : offset + quota]
    return sample


def _predict(
    batches: Iterator[pa.RecordBatch], languages: list[LanguageModel]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*(language.name for language in languages), UNDETERMINED])
    for chunk in arrays.iter_chunks(batches, size=_CHUNK_BYTES):
        is_scorable = chunk["has_letter"].to_numpy(zero_copy_only=False) & bool(
            languages
        )
        best_idx, (score, entropy) = np.full(len(chunk), len(languages)), np.zeros(
            (2, len(chunk))
        )
        if is_scorable.any():
            bits, sizes = _compute_encoding_costs(
                chunk["text"].filter(is_scorable), languages
            )
            min_bits = bits.min(axis=0)
            best_idx[is_scorable] = bits.argmin(axis=0)
            score[is_scorable] = 1 / np.exp2(min_bits - bits).sum(axis=0)
            entropy[is_scorable] = min_bits / np.maximum(sizes, 1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(best_idx),
                "score": score,
                "bits_per_byte": pa.array(entropy, mask=~is_scorable),
            }
        )


def _compute_encoding_costs(
    texts: pa.Array, languages: list[LanguageModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost in bits per language and text, and the number of bytes parsed per text.

    Bytes absent from every model are uninformative and treated as spaces. Symbol 0 separates texts.
    """
    is_used = np.arange(256) == SPACE
    for language in languages:
        is_used[language.edges[:, 1]] = True
    byte_to_symbol = np.cumsum(is_used).astype(np.uint8)
    alphabet = bytes(byte if is_used[byte] else SPACE for byte in LOWER_LETTERS)

    words = TokenizedTexts.of(pc.utf8_lower(texts), alphabet)
    offsets = words.offsets[words.bounds]
    symbols = np.insert(byte_to_symbol[words.data], offsets[1:], 0)
    bits = []
    for language in languages:
        table = build_transition_table(
            language.edges, byte_to_symbol, int(is_used.sum()) + 1
        )
        starts = find_phrase_starts(table, symbols)
        phrase_counts = (
            arrays.range_sums(starts, offsets + np.arange(len(offsets)), np.int32) - 1
        )
        # Each phrase is encoded as an offset into the training text plus a length.
        bits.append(phrase_counts * (np.log2(language.size) + 8))
    return np.array(bits), np.diff(offsets)
