"""Compression-based language identification: text compresses best with its language's dictionary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.documents import text_or_empty, with_struct_fields
from linkloom.runtime import scratch_table

UNDETERMINED = "und"

# Matches up to 200 characters, ending at a word boundary if the script uses spaces.
_PASSAGE_PATTERN = r"(?s).{1,200}(?!\S)|.{1,200}"

# Compress in blocks so that matches come from the dictionary rather than from earlier in the text.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 5
_TEXTS_PER_BATCH = 256

# Zstandard stores a block raw unless compression saves some bytes, so all languages would tie on
# very short texts. This padding always saves enough, and saves the same under every dictionary.
_PADDING = bytes(64)


def train_dictionaries(
    documents: DataFrame, passages: int = 1000, total_passages: int = 200_000
) -> dict[str, bytes]:
    """Build a raw-content dictionary per non-null ``lang``, most frequent language first.

    Each dictionary holds up to ``passages`` passages. If that would exceed ``total_passages``, the
    total is split evenly across languages, with at least one each. A passage has at most 200
    characters, which bounds the data collected to the driver. Passages are sampled by hash from any
    position in texts that contain a letter, and are deduplicated.
    """
    valid_docs = documents.select("lang", "text").filter(F.col("text").rlike(r"\p{L}"))
    distinct_texts = valid_docs.select("lang", F.xxhash64("text")).dropna().distinct()
    lang_counts = scratch_table(distinct_texts.groupBy("lang").count(), "languages")
    num_languages = lang_counts.count()
    passages = max(1, min(passages, total_passages // max(num_languages, 1)))
    sample_bucket = F.pmod(F.xxhash64("text"), F.col("count"))
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    passage_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
    )
    sample = (
        valid_docs.join(
            (
                F.broadcast(lang_counts)
                if num_languages <= total_passages
                else lang_counts
            ),
            "lang",
        )
        .filter(sample_bucket < passages)
        .select("lang", passage)
        .distinct()
        .withColumn("place", passage_rank)
        .filter(F.col("place") <= passages)
        .toArrow()
        .sort_by("place")
    )
    passages_by_lang = {
        row.lang: [] for row in lang_counts.orderBy(F.desc("count"), "lang").collect()
    }
    for lang, passage in zip(
        sample["lang"].to_pylist(), _normalize_texts(sample["passage"])
    ):
        passages_by_lang[lang].append(passage)
    return {lang: b" ".join(parts) for lang, parts in passages_by_lang.items()}


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add language predictions by compressing each full text with every dictionary.

    - ``best_language`` has the smallest compressed size. Ties go to the first dictionary.
    - ``margin`` is the relative size reduction over the runner-up, or 1 if there is none.
    - ``confidence`` ranges from 0 to 1. Each extra compressed byte halves a language's odds.
    - ``language`` is the best language, or ``und`` if the margin is below ``min_margin``.

    If a text is null or has no letters, or there are no dictionaries, both labels are ``und`` and
    both scores are zero. Rows are classified independently, including duplicates, and empty input
    gives empty output. Other columns are preserved unless an output column has the same name.
    """
    labels = np.array([*dictionaries, UNDETERMINED])
    contents = list(dictionaries.values())

    @F.arrow_udf(
        "language string, best_language string, margin double, confidence double"
    )
    def identify_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = list(map(_build_compressor, contents))
        for texts in batches:
            best_index, margin, confidence = _select_best_compressors(
                texts, compressors
            )
            fields = {
                "language": labels[np.where(margin < min_margin, -1, best_index)],
                "best_language": labels[best_index],
                "margin": margin,
                "confidence": confidence,
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(documents, identify_udf(text_or_empty()))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase each text and strip digits and symbols, since these say little about language."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        lowered = pc.utf8_lower(texts.slice(start, _TEXTS_PER_BATCH))
        words = pc.replace_substring_regex(
            lowered, r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " "
        )
        yield from words.cast(pa.large_binary()).to_pylist()


def _select_best_compressors(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's best compressor index (-1 if none), margin and confidence."""
    best_index, (margin, confidence) = np.full(len(texts), -1), np.zeros(
        (2, len(texts))
    )
    has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if compressors and has_letters.any():
        sizes = np.array(
            [_compressed_sizes(text, compressors) for text in _normalize_texts(texts)]
        )[has_letters]
        sorted_sizes = np.sort(sizes, axis=1)
        best_index[has_letters] = sizes.argmin(axis=1)
        margin[has_letters] = (
            1 - sorted_sizes[:, 0] / sorted_sizes[:, 1] if len(compressors) > 1 else 1.0
        )
        confidence[has_letters] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(
            axis=1
        )
    return best_index, margin, confidence


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    padded_text = b" " + text + b" "
    starts = range(0, len(padded_text), _BLOCK_BYTES)
    blocks = [padded_text[start : start + _BLOCK_BYTES] + _PADDING for start in starts]
    return [
        sum(map(len, map(compressor.compress, blocks))) for compressor in compressors
    ]
