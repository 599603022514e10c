"""What the lines of one block of a CSV file do to its quote state, worked out in a task for many lines at once.

A quote opens a cell only at the cell's start, so ``5" disk`` is plain text. Once a record has run over a line break
it must be strictly quoted: otherwise a lost closing quote would make the next note's opening quote pass for it,
and the rows between the two would vanish into one cell.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A walk keeps a block's share of a straddling record up to this size. For a longer one the block is read again.
MAX_EDGE_BYTES = 1 << 18
# A first record beyond this size is no header.
MAX_HEADER_BYTES = 1 << 24

_QUOTED_TEXT = '[^"]*(?:""[^"]*)*'
_LOOSE_CELL = f'(?:"{_QUOTED_TEXT}")?(?:[^,"][^,]*)?'
_STRICT_CELL = f'(?:"{_QUOTED_TEXT}"|[^,"]*)'
# A line that ends inside a cell if it starts outside one; one that does so if it starts inside; one that closes it.
OPENS_QUOTE = rf'^(?:{_LOOSE_CELL},)*"{_QUOTED_TEXT}\z'
_CONTINUES_QUOTE = rf'^{_QUOTED_TEXT}(?:",(?:{_STRICT_CELL},)*"{_QUOTED_TEXT})?\z'
_CLOSES_QUOTE = rf'^{_QUOTED_TEXT}"(?:,{_STRICT_CELL})*[\r\n]*\z'
_BLANK_LINE = r"^ *[\r\n]+\z"

_QUOTE, _FEED, _RETURN, _SPACE = b'"\n\r '


class LineBatch:
    """Consecutive lines, as ``texts`` that each have their own line end."""

    def __init__(self, values: pa.Array) -> None:
        """``values`` are the bytes between line feeds. A lone carriage return among them ends a line too."""
        run = pa.ListArray.from_arrays([0, len(values)], values)
        self._content = (
            pc.binary_join(run, pa.scalar(b"\n", values.type))[0].as_py() + b"\n"
        )
        codes = np.frombuffer(self._content, np.uint8)
        is_end = codes == _FEED
        is_end[:-1] |= (codes[:-1] == _RETURN) & ~is_end[1:]
        self._offsets = np.append(0, np.flatnonzero(is_end) + 1)
        starts = self._offsets[:-1]
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        self.texts = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast(values.type)

        has_quote = np.logical_or.reduceat(codes == _QUOTE, starts)
        self._opens = self._matching(OPENS_QUOTE, has_quote)
        self._stays = self._matching(_CONTINUES_QUOTE, has_quote) | ~has_quote
        self.is_empty = self._matching(_BLANK_LINE, codes[starts] <= _SPACE)

    def quote_states(self, inside: bool) -> np.ndarray:
        """Whether a quoted cell is open before each line, and after the last.

        A line settles the state whatever it was, flips it or leaves it. So the state is the last settled one, flipped
        as often as lines have flipped it since.
        """
        opens = np.append(inside, self._opens)
        stays = np.append(inside, self._stays)
        flips = np.logical_xor.accumulate(opens & ~stays)
        last_settled = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays))
        return (opens ^ flips)[last_settled] ^ flips

    def has_stray_quote(self, starts_inside: np.ndarray) -> bool:
        """Whether a line that starts inside a cell neither stays in one nor ends its record by the strict rules."""
        leaving = starts_inside & ~self._stays
        return bool((self._matching(_CLOSES_QUOTE, leaving) != leaving).any())

    def is_foreign(self) -> bool:
        """Whether the text is not UTF-8. UTF-16 without a byte-order mark would pass, but for its zero bytes."""
        try:
            return "\0,\0" in self._content.decode()
        except UnicodeDecodeError:
            return True

    def extend(
        self, earlier: bytes | None, adjacent: np.ndarray, max_bytes: int
    ) -> bytes | None:
        """``earlier`` followed by the ``adjacent`` lines; None once that has outgrown ``max_bytes``."""
        chosen = np.flatnonzero(adjacent)
        if earlier is None or not len(chosen):
            return earlier
        start = self._offsets[chosen[0]]
        end = self._offsets[chosen[-1] + 1]
        return (
            earlier + self._content[start:end]
            if len(earlier) + end - start <= max_bytes
            else None
        )

    def _matching(self, pattern: str, among: np.ndarray) -> np.ndarray:
        matches = among.copy()
        if among.any():
            matches[among] = pc.match_substring_regex(
                self.texts.filter(among), pattern
            ).to_numpy(zero_copy_only=False)
        return matches


@dataclass
class QuoteTracker:
    """Follows the quotes through a block, under one assumption about whether it starts ``inside`` a cell.

    ``lead`` is the text that continues a record of the block before. Of the ``n_records`` that begin in the block,
    ``header`` is the first, if it is wanted and so starts out empty, and ``tail`` is the last.
    """

    inside: bool
    header: bytes | None = None
    misquoted: bool = False
    n_records: int = 0
    lead: bytes | None = b""
    tail: bytes | None = b""

    def advance(self, lines: LineBatch) -> None:
        """Take in the block's next lines."""
        states = lines.quote_states(self.inside)
        begins = ~states[:-1] & ~lines.is_empty
        in_record = begins | states[:-1]
        numbers = self.n_records + np.cumsum(begins)
        if self.n_records <= 1:
            self.lead = lines.extend(
                self.lead, in_record & (numbers == 0), MAX_EDGE_BYTES
            )
            self.header = lines.extend(
                self.header, in_record & (numbers == 1), MAX_HEADER_BYTES
            )
        self.inside, self.n_records = bool(states[-1]), int(numbers[-1])
        if self.n_records:
            earlier = b"" if begins.any() else self.tail
            self.tail = lines.extend(
                earlier, in_record & (numbers == self.n_records), MAX_EDGE_BYTES
            )
        self.misquoted = self.misquoted or lines.has_stray_quote(states[:-1])
