"""Packing documents into as few fixed-length token sequences as possible.

What a sequence can hold depends on document lengths alone, and there are no
more lengths than tokens in a sequence.  So the plan is made for the counts of
all lengths: a filling is a set of lengths that share a sequence, used as often
as the counts allow.  The plan's size doesn't grow with the documents, which
then take their places by their number among those of equal length.

The first plan takes the best fit each time.  If fewer sequences might do, a
linear program finds the best packing in fractions of sequences: its whole
parts are kept, and its size shows how few sequences there can be.  The rest is
packed by bin completion with branch and bound.  The longest document left gets
each of the undominated fillings in turn.  A branch ends when it wastes more
tokens than a solution with fewer sequences than the best one may waste.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.files import stored
from cadenza.llm.rows import schema_with, small_batches
from cadenza.llm.tokens import encoder, texts_of

MAX_STEPS = 20_000  # fillings that the search may try; then the best solution so far stands
MAX_TURNS = 2_000  # fillings that the packing in fractions may bring in
GROUP_ROWS = 50_000  # pieces of one length that are numbered together, about

Plan = list[tuple[int, tuple[int, ...]]]  # how often a filling is used, and its lengths


def least_sequences(counts: np.ndarray) -> int:
    """No packing has fewer sequences; ``counts[n]`` is the number of pieces of n tokens."""
    room = len(counts) - 1
    lengths = np.arange(room + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half = room // 2
    best = -(-int(tokens[-1]) // room)
    for small in range(1, half + 1):  # pieces shorter than this are left out
        alone = number[-1] - number[half]
        paired = number[room - small] - number[half]
        free = paired * room - (tokens[room - small] - tokens[half])
        rest = tokens[half] - tokens[small - 1] - free
        best = max(best, int(alone + max(0, -(-int(rest) // room))))
    return best


def _fillings(counts: np.ndarray, room: int, spare: int, after: tuple[int, ...] | None) -> Iterator[tuple[int, ...] | None]:
    """All undominated ways to fill ``room`` tokens but for ``spare``, the fullest first, then those of longer pieces.

    A filling is dominated if a piece left can join it, or take the place of
    some of its pieces that are no longer together; one piece is preferred to
    several of the same total.  None stands for a dominated one.  With
    ``after``, fillings up to that one in this order are left out.
    """
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    number = counts[lengths].tolist()
    least = 0 if after is None else room - sum(after)
    if lengths and lengths[-1] == room:
        if after is None:
            yield (room,)
        return
    reach, tokens = [1], [0]  # sums (as bits) and total of the pieces up to each length
    for x, n in zip(lengths, number):
        sums, n, step = reach[-1], min(n, room // x), 1
        while n:
            step = min(step, n)
            sums |= sums << step * x
            n, step = n - step, 2 * step
        reach.append(sums & (2 << room) - 1)
        tokens.append(tokens[-1] + x * number[len(tokens) - 1])

    def choose(end: int, rest: int, waste: int, sums: int, free: int) -> Iterator[tuple[int, ...] | None]:
        """Pieces of ``lengths[:end]`` that make ``rest``, beside others with these ``sums``."""
        for i in range(end - 1, -1, -1):
            x = lengths[i]
            if x <= waste:  # such pieces would fit as well, so none may be left
                if tokens[i + 1] == rest:
                    yield tuple(y for j in range(i, -1, -1) for y in [lengths[j]] * number[j])
                return
            if not reach[i + 1] >> rest & 1:
                return
            for n in range(min(number[i], rest // x), 0, -1):
                if not reach[i] >> rest - n * x & 1:
                    continue
                left = free if n < number[i] else free & ~(1 << x)
                new, near, width = 0, left, 1
                for _ in range(n):
                    new = (new | sums) << x
                while width <= waste:  # sums that a piece left exceeds by no more than the waste
                    step = min(width, waste + 1 - width)
                    near, width = near | near >> step, width + step
                if new & ~(1 << x) & near or left >> x + 1 & (1 << waste) - 1:
                    yield None
                elif n * x == rest:
                    if not i or lengths[0] > waste:
                        yield (x,) * n
                else:
                    for others in choose(i, rest - n * x, waste, sums | new, left):
                        yield others and (x,) * n + others

    for waste in range(least, min(spare, room) + 1):
        if tokens[np.searchsorted(lengths, waste, "right")] > room - waste:
            return
        if waste == room:
            if after is None:
                yield ()
        elif reach[-1] >> room - waste & 1:
            for filling in choose(len(lengths), room - waste, waste, 1, sum(1 << x for x in lengths)):
                known = after is not None and waste == least and filling and filling >= after
                yield None if known else filling


def best_fit(counts: np.ndarray) -> Plan:
    """Fill each sequence with the longest piece that fits, again and again."""
    counts, plan = counts.copy(), []
    for longest in range(len(counts) - 1, 0, -1):
        while counts[longest]:
            filling, room = Counter(), len(counts) - 1
            while room > 0:
                free = counts[:room + 1].copy()
                for x, n in filling.items():
                    if x <= room:
                        free[x] -= n
                fits = np.flatnonzero(free[1:] > 0)
                if not len(fits):
                    break
                piece = int(fits[-1]) + 1
                taken = min(int(free[piece]), room // piece)
                filling[piece] += taken
                room -= taken * piece
            times = min(int(counts[x]) // n for x, n in filling.items())
            for x, n in filling.items():
                counts[x] -= times * n
            plan.append((times, tuple(sorted(filling.elements(), reverse=True))))
    return plan


def _first_basis(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Fillings of best fit in fractions of sequences, one for each length, which it uses up."""
    room, left = len(counts) - 1, counts.astype(float)
    index = {int(x): i for i, x in enumerate(lengths)}
    basis = np.zeros((len(lengths), len(lengths)), np.int64)
    open_ = lengths.tolist()
    while open_:
        filling, free, i = {}, room, len(open_)
        while i := bisect_right(open_, free, 0, i):
            i -= 1
            filling[open_[i]], free = free // open_[i], free % open_[i]
        end = min(filling, key=lambda x: left[x] / filling[x])
        times = left[end] / filling[end]
        for x, n in filling.items():
            left[x] = max(0, left[x] - times * n)
            basis[index[x], index[end]] = n
        open_.remove(end)
    return basis


def relaxed(counts: np.ndarray, max_turns: int = MAX_TURNS) -> tuple[Plan, int]:
    """The whole sequences of the best packing in fractions of sequences, and a number that no packing goes below.

    This is the simplex method.  Each turn brings in the filling that is worth
    most at the current prices of the lengths.
    """
    room, lengths = len(counts) - 1, np.flatnonzero(counts)
    need, fits = counts[lengths].astype(float), np.searchsorted(lengths, np.arange(room + 1), "right")
    basis = _first_basis(counts, lengths)
    inverse = np.linalg.inv(basis)
    times, least = inverse @ need, 0.0
    for _ in range(max_turns):
        price = inverse.sum(0)
        worth, last = np.zeros(room + 1), np.full(room + 1, -1)
        for free in range(int(lengths[0]), room + 1):
            sums = worth[free - lengths[:fits[free]]] + price[:fits[free]]
            last[free] = sums.argmax()
            worth[free] = sums[last[free]]
        least = max(least, price @ need / worth[room])
        if worth[room] < 1 + 1e-9 or np.ceil(least * (1 - 1e-9)) >= times.sum() * (1 - 1e-9):
            break
        filling, free = np.zeros(len(lengths), np.int64), room
        while last[free] >= 0:
            filling[last[free]] += 1
            free -= lengths[last[free]]
        change = inverse @ filling
        ratio = np.full(len(lengths), np.inf)
        np.divide(times, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        enters = max(0.0, ratio[out])
        times -= enters * change
        times[out], basis[:, out] = enters, filling
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    left, plan = counts[lengths], []
    for n, filling in zip(np.floor(times + 1e-6).astype(np.int64), basis.T):
        used = np.flatnonzero(filling)
        n = min(int(n), int((left[used] // filling[used]).min()))
        if n > 0:
            left[used] -= n * filling[used]
            plan.append((n, tuple(np.repeat(lengths, filling)[::-1].tolist())))
    return plan, int(np.ceil(least * (1 - 1e-9)))


def _size(plan: Plan) -> int:
    return sum(times for times, _ in plan)


def complete(counts: np.ndarray, max_steps: int = MAX_STEPS) -> Plan:
    """A plan for all pieces.  ``counts[0]`` must be 0, and ``len(counts) - 1`` is the room of a sequence."""
    least = least_sequences(counts)
    best = _search(counts, best_fit(counts), least, 4 * np.count_nonzero(counts))  # often enough for many lengths
    if _size(best) > least:
        whole, bound = relaxed(counts)
        least, rest = max(least, bound), counts.copy()
        for times, filling in whole:
            for x, n in Counter(filling).items():
                rest[x] -= times * n
        found = whole + _search(rest, best_fit(rest), max(least - _size(whole), least_sequences(rest)), max_steps)
        best = min(best, found, key=_size)
    return _search(counts, best, least, max_steps)


def _search(counts: np.ndarray, best: Plan, least: int, max_steps: int) -> Plan:
    """The first plan of ``least`` sequences, or else the best one found; ``best`` is the one to beat."""
    room, used = len(counts) - 1, _size(best)
    total = int((counts * np.arange(room + 1)).sum())
    left, plan, wasted, steps = counts.copy(), [], 0, 0
    open_: list[Iterator[tuple[int, ...] | None]] = []

    def place(times: int, filling: tuple[int, ...]) -> None:
        nonlocal wasted
        for x, n in Counter(filling).items():
            left[x] -= times * n
        wasted += times * (room - sum(filling))

    while used > least and steps < max_steps:
        spare = (used - 1) * room - total - wasted
        if len(open_) == len(plan):
            longest = int(np.flatnonzero(left)[-1]) if left.any() else 0
            if not longest:
                best, used = list(plan), _size(plan)
                open_.append(iter(()))
            else:
                others = left.copy()
                others[longest] -= 1
                last = plan[-1][1] if plan else (0,)
                open_.append(((longest, *x) if x is not None else None for x in _fillings(
                    others, room - longest, spare, last[1:] if last[0] == longest else None)))
        steps += 1
        filling = next(open_[-1], ())
        if filling:
            waste = room - sum(filling)
            times = min(int(left[x]) // n for x, n in Counter(filling).items())
            if waste:  # more of these might break the bound where fewer don't
                times = min(times, spare // waste)
            if times > 0:
                place(times, filling)
                plan.append((times, filling))
        elif filling is not None:
            open_.pop()
            if not plan:
                break
            times, filling = plan.pop()
            place(-times, filling)
            if times > 1:  # the same filling, less often
                place(times - 1, filling)
                plan.append((times - 1, filling))
    return best


def pieces(documents: DataFrame, tokenizer: str, room: int, end_id: int) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces of ``room`` ids; only the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
                ids = np.append(encode.encode(text), end_id).astype("<u4")
                edges = [0, *range(len(ids) % room or room, len(ids) + 1, room)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.transform(small_batches).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(documents: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0) -> DataFrame:
    """A place for every piece of every document: sequence_id and offset.

    Returns doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id and offset.  Null text is empty and takes one
    token, its ``end_id``.  Rows that repeat are packed once each.  Columns
    besides doc_id and text are ignored.
    """
    found = stored(pieces(documents, tokenizer, room, end_id), "pieces")
    counts = np.zeros(room + 1, np.int64)
    for row in found.groupBy("length").count().collect():  # a row for each length
        counts[row["length"]] = row["count"]
    places = _places(complete(counts)) if counts.any() else {}

    groups = max(64, int(counts.sum()) // GROUP_ROWS)  # a few common lengths may have most rows
    grouped = found.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (grouped.groupBy("length", "group").count()
             .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    among = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (grouped.withColumn("number", F.row_number().over(among)).join(sizes, ["length", "group"])
                .select(*found.columns, (F.col("number") - 1 + F.col("before")).alias("number")))

    columns = found.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, length = (batch.column(x).to_numpy() for x in ("number", "length"))
            sequence, offset = np.empty(len(number), np.int64), np.empty(len(number), np.int64)
            for size in np.unique(length):
                mine = np.flatnonzero(length == size)
                first, copies, base, start = places[int(size)]
                at = np.searchsorted(first, number[mine], "right") - 1
                inside = number[mine] - first[at]
                sequence[mine] = base[at] + inside // copies[at]
                offset[mine] = start[at] + inside % copies[at] * size
            kept = [batch.column(x) for x in columns]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    return numbered.transform(small_batches).mapInArrow(place, schema_with(found, "sequence_id long, offset long"))


def _places(plan: Plan) -> dict[int, np.ndarray]:
    """For each length, the number of the first piece, copies in a sequence, first sequence and offset of each filling."""
    found: dict[int, list[tuple[int, int, int, int]]] = {}
    number, sequence = Counter(), 0
    for times, filling in plan:
        offset = 0
        for length, copies in Counter(filling).items():
            found.setdefault(length, []).append((number[length], copies, sequence, offset))
            number[length] += times * copies
            offset += length * copies
        sequence += times
    return {length: np.array(rows).T for length, rows in found.items()}
