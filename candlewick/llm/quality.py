"""Quality rules from how well a text compresses, after a few counting rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.wordhash import shingle_hashes, slices, word_hashes
from candlewick.llm.workers import prepare_workers

#: Compressed size over size that a text may have: (up to so many bytes, least, most).
#: Prose shrinks more the longer it is; below the band it repeats itself, above it is
#: noise such as encoded data. Short texts hardly shrink, whatever they say. Base64 shrinks
#: to 0.87 at 400 bytes, 0.79 at 1 KB and 0.76 at 4 KB, so the upper limits lie below that.
BANDS = ((128, 0.0, 99.0), (256, 0.4, 99.0), (384, 0.4, 0.86), (512, 0.4, 0.83), (1024, 0.35, 0.78),
         (2048, 0.3, 0.76), (4096, 0.3, 0.74), (16384, 0.25, 0.74), (float("inf"), 0.2, 0.72))
#: Fixed chunks, the last of which may be shorter, are judged by the band of their size;
#: chunks with this share of the text's bytes may fall outside.
CHUNK_BYTES, ODD_CHUNKS = 4096, 0.2
_LEVEL = 3
_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def in_band(size: int, packed: int) -> bool:
    """Whether ``size`` bytes that compress to ``packed`` look like written text."""
    _, least, most = next(b for b in BANDS if size <= b[0])
    return least <= packed / max(size, 1) <= most


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows of three words that the text has twice or more."""
    windows = shingle_hashes(hashes, 3)
    if len(windows) < 2:
        return 0
    _, group, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[group] > 1
    words = np.zeros(len(hashes), bool)
    for k in range(3):
        words[k : k + len(windows)] |= again
    return int(words.sum())


def _measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    import zstandard

    packer = zstandard.ZstdCompressor(level=_LEVEL)
    for batch in batches:
        texts, rows = batch.tolist(), []
        for part in slices(texts):
            hashes, ends = word_hashes(texts[part], lower=False)
            for text, start, end in zip(texts[part], [0, *ends.tolist()], ends.tolist()):
                text = text or ""
                raw = text.encode("utf-8", "surrogatepass")
                lines = [x for x in text.split("\n") if x.strip(_SPACE.decode())]
                packed = len(packer.compress(raw))
                chunks = [raw[k : k + CHUNK_BYTES] for k in range(0, len(raw), CHUNK_BYTES)]
                odd = [len(c) for c in chunks if not in_band(len(c), len(packer.compress(c)))]
                rows.append((
                    end - start, len(text) - (len(raw) - len(raw.translate(None, _SPACE))),
                    len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
                    _repeated_words(hashes[start:end]), packed / max(len(raw), 1), len(chunks), len(odd),
                    in_band(len(raw), packed) and sum(odd) <= ODD_CHUNKS * len(raw)))
        yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                          "ratio", "n_chunks", "n_odd_chunks", "natural"])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, counts, compression ratio, ``base_failed``, ``kept``.

    The base rules fail texts with fewer than 50 words or with more than half of
    their words in repeated windows of three. What passes them is kept if the ratio
    of the whole text lies in the band for its length and so do nearly all of its
    fixed chunks. Null texts count as empty. Words are parted by ASCII white space.
    """
    prepare_workers(docs.sparkSession)
    measure = F.pandas_udf(_measure, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                           "n_repeat_words long, ratio double, n_chunks long, n_odd_chunks long, natural boolean")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return (docs.select(F.col(id_col), measure(text_col).alias("m")).select(id_col, "m.*")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("natural")).drop("natural"))
