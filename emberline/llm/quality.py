"""Quality rules on how much of a text repeats itself."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.similar import map_batches
from emberline.llm.textarrays import find_words, hash_words, mix64, text_pieces, word_windows
from emberline.sources import load_table

# Largest share of a text's word characters that repeated windows of so many
# words may cover, and that repeated lines may.
MOST_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MOST_REPEATED_LINES = 0.30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key whether it occurs more than once, and whether it did so before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def _covered(n: int, at: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words from ``at``."""
    steps = np.bincount(at, minlength=n + 1)[:n + 1] - np.bincount(at + size, minlength=n + 1)[:n + 1]
    return np.cumsum(steps)[:n] > 0


def _measure(shares: Mapping[int, float], line_share: float):
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, offsets, data in text_pieces(batch.column("text")):
            starts, ends, first = find_words(offsets, data)
            n, texts = len(starts), len(offsets) - 1
            hashes = hash_words(data, starts, ends)
            doc = np.repeat(np.arange(texts), np.diff(first))
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            characters = points[ends] - points[starts]
            word_chars = _sums(characters, first)
            own = mix64(np.arange(1, texts + 1, dtype=np.uint64))

            # Lines with a word are told apart by the hash of all their bytes.
            breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
            breaks = breaks[breaks < max(len(data), 1)]
            line = np.searchsorted(breaks, starts, "right") - 1
            held = np.unique(line)
            line_start = breaks[held]
            line_end = np.append(breaks, len(data))[held + 1]
            line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10)) if len(held) else line_end
            line_doc = doc[np.searchsorted(line, held)] if len(held) else held
            _, again = _repeats(hash_words(data, line_start, line_end) ^ own[line_doc])
            dup_lines = np.bincount(line_doc[again], minlength=texts)
            in_line = np.isin(line, held[again])
            too_much = _sums(characters * in_line, first) > line_share * word_chars

            windows, at = word_windows(hashes, first, 3)
            repeated, _ = _repeats(windows ^ own[doc[at]])
            repeat_words = _sums(_covered(n, at[repeated], 3), first)
            # A longer window repeats only where one of three words does.
            suspects = np.flatnonzero(repeat_words > 0)
            if len(suspects):
                keep = np.isin(doc, suspects)
                some, some_chars, some_doc = hashes[keep], characters[keep], doc[keep]
                some_first = np.searchsorted(some_doc, np.arange(texts + 1))
                for size, share in shares.items():
                    windows, at = word_windows(some, some_first, size)
                    _, again = _repeats(windows ^ own[some_doc[at]])
                    covered = _sums(some_chars * _covered(len(some), at[again], size), some_first)
                    too_much |= covered > share * word_chars
            words = np.diff(first)
            failed = (words < 50) | (100 * repeat_words > 50 * words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, texts), *map(pa.array, (
                    words, word_chars, _sums(_SYMBOL[data], offsets), dup_lines, repeat_words, failed, ~failed & ~too_much))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    return work


def repetition_quality(docs: DataFrame, shares: Mapping[int, float] = MOST_REPEATED,
                       line_share: float = MOST_REPEATED_LINES) -> DataFrame:
    """Measure how much of each text repeats, and decide whether to keep it.

    Returns ``doc_id``, the counts ``n_words, word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in windows of three that occur twice
    or more), then ``base_failed`` (under 50 words, or over half of them in such
    windows) and ``kept``.

    A text that passes the base rule is kept unless repetition covers too much
    of it: for each window length in ``shares``, the characters of words inside
    later occurrences of a window may make up at most that share of all word
    characters, and those in repeated lines at most ``line_share``.

    A NULL, empty or blank text has no words and fails the base rule. Each row is
    judged by itself; repeated rows give equal results.
    """
    return map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean", _measure(dict(shares), line_share))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdicts of all documents."""
    return repetition_quality(load_table(spark, tables_dir, "documents"))
