"""Token ids of texts from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Words whose ids are remembered, at about 200 bytes each.
KNOWN_WORDS = 1 << 20


#: Distinct words whose ids are worked out at once.
SLICE = 5_000


def look_up(texts: pa.ListArray, known: dict[str, bytes], learn: Callable[[list[str]], None]) -> list[np.ndarray]:
    """The ids of every text, given as its words, one array each.

    ``known`` holds the ids of words as 32-bit numbers; ``learn`` adds words to it.
    """

    def ids_of(words: list[str]) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            known.clear()
        learn([w for w in words if w not in known])
        return [known[w] for w in words]

    return join_ids(texts, ids_of)


def join_ids(texts: pa.ListArray, ids_of: Callable[[list[str]], list[bytes]]) -> list[np.ndarray]:
    """The ids of every text, given as its words, one array each.

    ``ids_of`` gives the ids of some distinct words as 32-bit numbers.
    """
    words = texts.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = words.indices.to_numpy()
    ids = [found for at in range(0, len(distinct), SLICE) for found in ids_of(distinct[at : at + SLICE])]
    sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
    flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
    # Copy each word's run of ids to all its places.
    lengths = sizes[codes]
    ends = np.cumsum(lengths)
    source = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - lengths), lengths)
    tokens = flat[source + np.arange(len(source))]
    edges = np.concatenate([[0], ends])[np.cumsum([0, *texts.value_lengths().to_pylist()])]
    return [tokens[a:b] for a, b in zip(edges, edges[1:])]
