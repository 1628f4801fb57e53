"""Find the rows of a huge JSON document in slices of its bytes, without seeing the whole document.

A slice may begin anywhere: in a string, after a backslash, at any depth. So each slice is first summed up for
every way in which it may begin. Put together in order, the sums tell how each slice does begin, and then each can be cut on its
own. Quotes, brackets and commas are ASCII, which never occurs within a longer UTF-8 character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, INSIDE, ESCAPED = range(3)  # of a string; after a backslash in one
_BLANKS = list(b" \t\r\n")


@dataclass(frozen=True)
class Structure:
    """For each byte: does it stand outside strings, and the depth of brackets before and after it."""

    chars: np.ndarray
    plain: np.ndarray
    before: np.ndarray
    after: np.ndarray
    end: int


def structure(data: bytes, begin: int = OUTSIDE, depth: int = 0) -> Structure:
    """Read a slice that begins in state ``begin`` at ``depth``; ``end`` is the state after it."""
    chars = np.frombuffer(data, np.uint8)
    at = np.arange(len(chars))
    slash = chars == ord("\\")
    last_other = np.maximum.accumulate(np.where(slash, -1, at))
    slashes = at - last_other + ((last_other < 0) & (begin == ESCAPED))
    escapes = slashes % 2 == 1
    quote = (chars == ord('"')) & ~np.append(begin == ESCAPED, escapes[:-1])
    inside = (np.cumsum(quote) + (begin != OUTSIDE)) % 2 == 1
    plain = ~inside & ~quote
    step = np.where(plain, np.isin(chars, list(b"[{")).astype(np.int64) - np.isin(chars, list(b"]}")), 0)
    after = depth + np.cumsum(step)
    return Structure(chars, plain, after - step, after, (ESCAPED if escapes[-1] else INSIDE) if inside[-1] else OUTSIDE)


def outline(data: bytes, begin: int, depth: int) -> tuple[bytes, np.ndarray]:
    """What of a slice belongs to the outermost object itself, brackets of its members included, and where it stands."""
    s = structure(data, begin, depth)
    at = np.flatnonzero(np.minimum(s.before, s.after) <= 1)
    return s.chars[at].tobytes(), at


@dataclass(frozen=True)
class RowPieces:
    """Rows, or parts of rows, in a slice of the list of rows.

    ``numbers`` counts the rows that begin in the slice from 1; a part of an earlier row has 0. ``whole`` tells
    which are complete. ``marks`` holds the first and last of the slice's row starts (``[``) and commas between rows.
    """

    numbers: list[int]
    texts: list[bytes]
    whole: list[bool]
    starts: int
    marks: str


def rows(data: bytes, begin: int, depth: int, first: int, last: int) -> RowPieces | None:
    """The rows between the places ``first`` and ``last`` of a slice, where rows are lists at depth 2; None if anything
    but rows with one comma between them stands there."""
    s = structure(data, begin, depth)
    within = np.zeros(len(s.chars), bool)
    within[max(first, 0) : max(last, 0)] = True
    opens = within & s.plain & (s.before == 2) & (s.after == 3)
    between = within & (s.before == 2) & (s.after == 2)
    commas = between & (s.chars == ord(","))
    marks = s.chars[opens | commas]
    odd = between & ~commas & ~np.isin(s.chars, _BLANKS)
    if odd.any() or (s.chars[opens] != ord("[")).any() or (marks[1:] == marks[:-1]).any():
        return None
    starts = np.flatnonzero(opens).tolist()
    ends = (np.flatnonzero(within & s.plain & (s.before == 3) & (s.after == 2)) + 1).tolist()
    number = 1
    if first <= 0 and depth > 2 and last > 0:
        starts, number = [0, *starts], 0
    whole = [i < len(ends) and (i + number) > 0 for i in range(len(starts))]
    texts = [data[a:b] for a, b in zip(starts, ends + [len(data)], strict=False)]
    numbers = list(range(number, number + len(starts)))
    return RowPieces(numbers, texts, whole, int(opens.sum()), marks[[0, -1]].tobytes().decode() if len(marks) else "")
