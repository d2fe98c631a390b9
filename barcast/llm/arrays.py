"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, which bounds their memory whatever the size of an Arrow batch.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about ``size`` bytes each."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = [*np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def release_memory() -> None:
    """Return to the system what Arrow's and NumPy's allocators hold unused.

    Neither can use what the other has freed, and a worker outlives its tasks, so their peaks would otherwise add up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The same batches, with :func:`release_memory` ahead of each and after the last."""
    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of their ``text`` column."""
    return (
        batch[part]
        for batch in iter_with_memory_release(batches)
        for part in text_slices(batch["text"])
    )


class TokenizedTexts(NamedTuple):
    """The words of some texts as places in their vocabulary. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    blanks = np.flatnonzero(codes == coded.dictionary.index("").as_py())
    return TokenizedTexts(
        coded.dictionary,
        np.delete(codes, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )
