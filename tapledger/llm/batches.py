"""Helpers for processing a task's texts with NumPy in bounded-size chunks."""

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
SPACE = ord(" ")

_REST_OF_WORD = re.compile(r"\S{0,1000}")


def as_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes (empty for null), so that invalid UTF-8 reaches Python intact."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def slice_by_size(items: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Split ``items`` into consecutive slices whose byte ``sizes`` sum to about ``CHUNK_BYTES``."""
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    )
    bounds = zip([0, *split_points], [*split_points, len(items)])
    return (items[start:stop] for start, stop in bounds if stop > start)


def decode_in_chunks(encoded: pa.Array) -> Iterator[list[str]]:
    """Yield the decoded texts in order, in lists of about ``CHUNK_BYTES``; no text is split."""
    for chunk in slice_by_size(encoded, pc.binary_length(encoded).to_numpy() + 1):
        yield [raw.decode(errors="replace") for raw in chunk.to_pylist()]


class TextSegment(NamedTuple):
    """A segment of the text at index ``owner``, beginning at character offset ``start``."""

    owner: int
    start: int
    text: str


def batch_text_segments(
    texts: Sequence[str], overlap: int = 0
) -> Iterator[list[TextSegment]]:
    """Yield text segments in bounded-size batches, so that long texts need no extra working memory.

    Long texts are split at word boundaries, unless a word exceeds 1,000 characters. Each segment
    overlaps the next by ``overlap`` alphanumeric characters.
    """
    overlap_regex = re.compile(rf"(?:[\W_]*[^\W_]){{0,{overlap}}}")
    batch, batch_size = [], 0
    for text_index, text in enumerate(texts):
        start = 0
        while start < max(len(text), 1):
            if batch_size > CHUNK_BYTES:
                yield batch
                batch, batch_size = [], 0
            end = _REST_OF_WORD.match(text, start + CHUNK_BYTES).end()
            batch.append(
                TextSegment(
                    text_index,
                    start,
                    text[start : overlap_regex.match(text, end).end()],
                )
            )
            start, batch_size = max(end, 1), batch_size + end - start
    yield batch


def map_texts(
    text: Column, kernel: Callable[[list[str]], Sequence], return_type: str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that returns one ``return_type`` value per text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(encoded: pa.Array) -> pa.Array:
        results = [
            pa.array(kernel(texts), arrow_type) for texts in decode_in_chunks(encoded)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(process_batch, data_type)(as_bytes(text))


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the newline-terminated texts as one code point array, plus their boundary offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def all_characters() -> np.ndarray:
    """Return an array of every Unicode character, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def case_folding_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps others to a space."""
    characters = all_characters()
    is_alnum = np.strings.isalnum(characters)
    table = np.where(is_alnum, characters.view(np.uint32), np.uint32(SPACE))
    uppercase = np.flatnonzero(is_alnum & np.strings.isupper(characters))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges given by start and length into parallel arrays of range ids and indices."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )
