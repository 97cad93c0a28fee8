"""Language identification by compression.

Every language is a zstandard dictionary of raw text. A text compresses best
after text of its own language, so the language with the smallest output is
chosen. Only lower-cased words are compared. The decision is rejected when the runner-up is about as small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from chipguard.llm.texts import id_and_text, stratified

UNDETERMINED = "und"
BREAKS = re.compile(r"[\W\d_]+")


def plain(text: str) -> bytes:
    """Lower-case words alone, as signs and case say little about a language."""
    return BREAKS.sub(" ", f" {text.lower()} ").encode()


def learn_languages(labelled: DataFrame, docs_per_language: int = 300, max_chars: int = 10_000,
                    dictionary_bytes: int = 100_000) -> dict[str, bytes]:
    """A raw-content dictionary per value of `lang`.

    Each is filled from the first `max_chars` characters of about
    `docs_per_language` texts and holds at most `dictionary_bytes`. Rows without text or
    language are left out.
    """
    usable = labelled.where((F.length("text") > 0) & F.col("lang").isNotNull()).select(
        "doc_id", F.substring("text", 1, max_chars).alias("text"), "lang")
    texts: dict[str, list[str]] = {}
    for row in stratified(usable, "lang", docs_per_language).orderBy(F.xxhash64("doc_id"), "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: plain(" ".join(own))[-dictionary_bytes:].ljust(8, b" ") for lang, own in sorted(texts.items())}


def compressed_sizes(texts: list[str], languages: dict[str, bytes], level: int, block: int = 16_384) -> np.ndarray:
    """Compressed bytes of each text (rows) after each language's dictionary (columns).

    Long texts are compressed in blocks, each after the dictionary, so that it helps throughout.
    """
    params = zstandard.ZstdCompressionParameters.from_level(level, write_content_size=0, write_checksum=0, write_dict_id=0)
    sizes = np.zeros((len(texts), len(languages)), np.int64)
    raw = [plain(t) for t in texts]
    for k, content in enumerate(languages.values()):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(compression_params=params, dict_data=words).compress
        sizes[:, k] = [sum(len(compress(t[i:i + block])) for i in range(0, len(t), block)) for t in raw]
    return sizes


def language_of(text: Column, languages: dict[str, bytes], min_margin: float = 0.005, level: int = 7) -> Column:
    """(lang_pred, score, rejected) of each whole text.

    `score` is the share by which the best language's output is smaller than the
    runner-up's (1 if there is no other). Below `min_margin` the text is rejected,
    but still carries its best guess; of equal sizes the first name wins. A text
    that is null or has no letter is `und`, with score 0, and rejected. So is every
    text when no language is known.
    """
    names = [*languages, UNDETERMINED]

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            if languages and texts:
                sizes = compressed_sizes(texts, languages, level)
                best = sizes.argmin(1)
                ranked = np.sort(sizes, 1)
                score = 1 - ranked[:, 0] / np.maximum(1, ranked[:, 1]) if len(languages) > 1 else np.ones(len(texts))
                lacking = np.array([not any(map(str.isalpha, t)) for t in texts], bool)
                best, score = np.where(lacking, len(languages), best), np.where(lacking, 0.0, score)
            rejected = (best == len(languages)) | (score < min_margin)
            yield pa.StructArray.from_arrays(
                [pa.array([names[i] for i in best], pa.string()), pa.array(score, pa.float64()), pa.array(rejected)],
                names=["lang_pred", "score", "rejected"])

    return identified(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame, languages: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """doc_id, lang_pred, score and rejected for every document, as `language_of` gives them.

    Repeated rows are classified each, an empty table gives no rows, and other columns are ignored.
    """
    found = id_and_text(docs).select("doc_id", language_of(F.col("text"), languages, min_margin).alias("found"))
    return found.select("doc_id", "found.*")
