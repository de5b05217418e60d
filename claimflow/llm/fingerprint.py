"""Document fingerprints from the phrases that a dictionary compressor would find.

A text is parsed as Lempel and Ziv's 1978 method does: each phrase is the
longest one seen before plus one character. The least hashes of the phrase set
are the fingerprint; two fingerprints estimate how many phrases their texts
share, which follows how well either text would compress the other.
"""

from __future__ import annotations

import base64
import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimflow.llm import words


def phrase_ends(text: str, known: list[int] | None = None, seen: set[str] | None = None) -> list[int]:
    """End of each phrase of ``text``.

    ``known`` and ``seen`` continue an earlier parse: its ends so far and the
    set of its phrases, to which the new ones are added.
    """
    ends = list(known or [])
    seen = set() if seen is None else seen
    start, size, stop = ends[-1] if ends else 0, 1, len(text)
    while start < stop:
        # All beginnings of a seen phrase were seen, so search from the last phrase's length.
        end = start + size
        if text[start:end] in seen:
            end += 1
            while text[start:end] in seen and end <= stop:
                end += 1
        else:
            while end - start > 1 and text[start : end - 1] not in seen:
                end -= 1
        if end > stop:  # the last phrase may be one seen before
            end = stop
        seen.add(text[start:end])
        ends.append(end)
        size, start = end - start, end
    return ends


def signature(text: str, ends: list[int], size: int) -> bytes:
    """The ``size`` least 32-bit hashes of the distinct phrases, in order."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    end = np.array(ends, np.int64)
    begin = np.concatenate([end[:0], [0], end[:-1]]) if len(end) else end
    hashes = words.distinct((words.span_hashes(codes + np.uint64(1), begin, end) >> np.uint64(32)).astype("<u4"))
    return hashes[:size].tobytes()


class Signer:
    """Fingerprints texts that come in related groups, parsing shared text once.

    The last few texts are remembered, as neighbouring rows may repeat them.
    Where a text begins like the first of its group, that part isn't parsed
    again.
    """

    def __init__(self, size: int, remember: int = 4):
        self.size, self.remember = size, remember
        self.known: dict[str, tuple[list[int], set[str], bytes]] = {}

    def _parse_like(self, first: str, text: str) -> tuple[list[int], set[str]]:
        """Phrases of ``text``, taking over those of ``first`` up to where they part."""
        if first not in self.known:
            return self._parse(text, [], set())
        ends, seen, signed = self.known[first]
        if not seen:  # taken over before
            return self._parse(text, [], set())
        shared = common_prefix(first, text)
        kept = bisect.bisect_right(ends, shared, hi=len(ends) - 1)
        last = len(ends) - (len(seen) < len(ends))  # the last phrase may repeat an earlier one
        seen.difference_update([first[a:b] for a, b in zip([0, *ends][kept:last], ends[kept:last], strict=True)])
        self.known[first] = ends, set(), signed
        return self._parse(text, ends[:kept], seen)

    @staticmethod
    def _parse(text: str, ends: list[int], seen: set[str]) -> tuple[list[int], set[str]]:
        return phrase_ends(text, ends, seen), seen

    def sign(self, texts: list[str | None]) -> list[bytes]:
        out = []
        first = texts[0] or ""
        for text in texts:
            text = text or ""
            if text not in self.known:
                alike = text is not first and text[: len(first) // 2] == first[: len(first) // 2]
                ends, seen = self._parse_like(first, text) if alike else self._parse(text, [], set())
                self.known[text] = ends, seen, signature(text, ends, self.size)
            out.append(self.known[text][2])
        while len(self.known) > self.remember:
            del self.known[next(iter(self.known))]
        return out


def common_prefix(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def likeness(a: bytes, b: bytes, size: int) -> float:
    """Estimated share of phrases in common, 0 to 1; two texts without phrases are alike."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = words.distinct(np.concatenate([x, y]))[:size]
    return float(np.isin(both, np.intersect1d(x, y, assume_unique=True)).mean()) if len(both) else 1.0


def fingerprint_texts(docs: DataFrame, texts: dict[str, str], compare: dict[str, tuple[str, str]] | None = None, size: int = 128) -> DataFrame:
    """Replace text columns by their fingerprints, and compare fingerprints.

    ``texts`` maps each new fingerprint column to its text column, ``compare``
    each new likeness column to two fingerprint columns. Whole texts are read.
    All other columns stay, unless a new one has their name. A fingerprint is ``size`` 32-bit hashes in base64.

    Equal texts have equal fingerprints. Null and empty texts have the empty
    one, which is like itself (1.0) and unlike all others (0.0).
    """
    compare = compare or {}
    used = list(dict.fromkeys(texts.values()))
    rest = [f for f in docs.schema.fields if f.name not in {*used, *texts, *compare}]
    made = [StructField(c, StringType()) for c in texts]
    schema = StructType([*rest, *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(size)
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in used]
            found: dict[str, list] = {c: [] for c in [*texts, *compare]}
            for i in range(batch.num_rows):
                signed = dict(zip(used, signer.sign([c[i].as_py() for c in columns]), strict=True))
                own = {name: signed[source] for name, source in texts.items()}
                for name, value in own.items():
                    found[name].append(base64.b64encode(value).decode())
                for name, (a, b) in compare.items():
                    found[name].append(likeness(own[a], own[b], size))
            kept = [batch.column(batch.schema.get_field_index(f.name)) for f in rest]
            new = [pa.array(found[c], pa.string()) for c in texts] + [pa.array(found[c], pa.float64()) for c in compare]
            yield pa.RecordBatch.from_arrays([*kept, *new], [*(f.name for f in rest), *texts, *compare])

    for name in compare:
        schema = schema.add(name, "double")
    return docs.withColumns({c: F.col(c).cast("string") for c in used}).mapInArrow(run, schema)
