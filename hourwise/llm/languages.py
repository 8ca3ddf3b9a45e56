"""Language identification by compression.

Each language has a raw-content zstandard dictionary of its own text. A text belongs to the language
whose dictionary makes it smallest; a narrow margin is a rejection. Only letters count: text is
lower-cased, and every run of other ASCII signs becomes one space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.storage import BROADCAST_ROWS
from hourwise.llm.words import tidy

UNKNOWN = "und"

# The labelled sample that a dictionary is made of: this many documents per language, this much
# of each, and this many bytes in the end. More documents or longer ones change nothing.
SAMPLE_DOCUMENTS = 600
SAMPLE_CHARS = 600
DICTIONARY_BYTES = 112_000
# From this many languages on, each gets an equal part of what so many would have.
FULL_LANGUAGES = 100

LEVEL = 5
# Texts are compressed in pieces, so that the dictionary counts for all of a long text.
PIECE_BYTES = 4096
# Least share by which the second-best language must be larger.
MIN_MARGIN = 0.002

_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_LETTER = regex.compile(r"\p{L}")


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def train(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Dictionary content per language from a bounded sample of the labelled rows.

    Rows count if ``usable`` is true and text and language are not null. Every language that has such
    a row is learnt. Its dictionary takes texts in the order of a hash, so it holds all the scripts
    that the language is written in. Lines that several languages share, such as licences, say
    nothing and are left out.
    """
    rows = docs.where(usable).select(
        F.col(lang_col).cast("string").alias("lang"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"), F.xxhash64(id_col, text_col).alias("order")
    ).where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n_rows"))
    n_languages = sizes.count()
    share = min(1.0, FULL_LANGUAGES / max(1, n_languages))
    documents = max(1, int(SAMPLE_DOCUMENTS * share))
    # Of evenly spread hashes, twice as many as needed lie below this share; no others are shuffled.
    place = F.col("order") / F.lit(2.0**64) + 0.5
    sizes = F.broadcast(sizes) if n_languages <= BROADCAST_ROWS else sizes
    near = rows.join(sizes, "lang").where(place * F.col("n_rows") <= 2 * documents + 20)
    picked = near.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))).where(F.col("n") <= documents)
    lines: dict[str, dict[bytes, None]] = {}
    for lang, _, text in sorted(picked.select("lang", "n", "text").collect()):
        lines.setdefault(lang, {}).update((_plain(line), None) for line in text.split("\n"))
    shared = Counter(line for own in lines.values() for line in own)
    size = int(DICTIONARY_BYTES * share)
    content = {lang: b" ".join(x for x in own if shared[x] == 1)[:size] for lang, own in lines.items()}
    # zstandard takes no dictionary of fewer than 8 bytes.
    return {lang: data.ljust(8) for lang, data in content.items()}


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for data in dictionaries.values():
        known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
    return out


def identify(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """(id_col, lang_pred, score, accepted) for every row of ``docs``.

    ``lang_pred`` is the best language, or ``und`` with score 0 if the text is null or has no
    letter, or no language was learnt. ``score`` weighs the sizes: near 1 if the others need many
    more bytes. ``accepted`` is false for ``und`` and for margins below ``min_margin``; equal sizes
    give the language that comes first by name, not accepted.
    """
    names = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors({name: dictionaries[name] for name in names})
        for batch in batches:
            langs, scores, accepted = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                if not names or not _LETTER.search(text):
                    langs.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                    continue
                data = _plain(text)
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors], float)
                best = int(sizes.argmin())
                langs.append(names[best])
                scores.append(float(1 / np.exp2(np.maximum(sizes[best] - sizes, -1000) / 4).sum()))
                others = np.delete(sizes, best)
                accepted.append(not len(others) or bool(others.min() - sizes[best] > min_margin * sizes[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs), pa.array(scores), pa.array(accepted)], ["id", "lang_pred", "score", "accepted"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(tidy(run), f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
