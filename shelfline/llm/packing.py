"""Packing documents into fixed-length training sequences by bin completion.

Only how many pieces there are of each length matters for a good packing, and there are at most as
many lengths as a sequence has tokens.  So the pieces are counted by length, the counts are packed
on the driver - a search of bounded size whatever the corpus holds - and the pieces are then dealt
out to the planned places where they are.

The search completes one sequence at a time around the longest piece left, depth first.  It goes
through all fillings of the remaining room that no other filling dominates, least waste first, and
applies each to as many sequences as counts and waste allow, then to fewer.  A branch is given up once its
sequences and the least that the rest must take exceed the number aimed at, which lies below the best
packing so far; best-fit decreasing gives the first one.  Branches that leave the first choice seldom
are searched before those that leave it often, so that an early choice is revised as soon as a late one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed
from .ranking import draw, running
from .tokens import Encoder
from .words import slices

CAPACITY = 2048
END_ID = 0
WORK = 400_000  # steps of the search for one number of sequences; a few seconds
NODE = 40  # steps that a completed sequence counts for

Filling = tuple[int, ...]


def best_fit(lengths: list[int], counts: dict[int, int], room: int) -> Filling:
    """Fill ``room`` with the largest piece that fits, again and again.  lengths: in descending order."""
    chosen: list[int] = []
    for size in lengths:
        times = min(room // size, counts[size])
        chosen += [size] * times
        room -= size * times
    return tuple(chosen)


def quick_fillings(lengths: list[int], counts: dict[int, int], room: int, most: int = 3, tries: int = 400) -> list[Filling]:
    """For a first packing: up to ``most`` undominated fillings of ``room``, least waste first, after at most ``tries`` steps.

    A piece that fits the room exactly dominates every other filling.  Otherwise a filling is
    dominated if one of its pieces could be replaced by a longer one that is left.
    """
    first = best_fit(lengths, counts, room)
    found = {first: room - sum(first)}

    def extend(chosen: Filling, start: int, space: int) -> None:
        nonlocal tries
        spare = lambda size: counts.get(size, 0) > chosen.count(size)
        if not space or spare(space):
            found[(*chosen, space) if space else chosen] = 0
            return
        full = True
        for k in range(start, len(lengths)):
            if lengths[k] < space and spare(lengths[k]):
                if tries <= 0 or 0 in found.values():
                    return
                full = False
                tries -= 1
                extend((*chosen, lengths[k]), k, space - lengths[k])
        if full and chosen and not any(map(spare, range(min(chosen) + 1, min(chosen) + space + 1))):
            found[chosen] = space

    extend((), 0, room)
    return sorted(found, key=found.get)[:most]


def _complete(counts: dict[int, int], capacity: int, swerve: int | None, limit: int) -> list[tuple[int, Filling]]:
    """Complete sequences until no piece is left; nothing once ``limit`` sequences are sure to be needed.

    swerve: which of the fillings found to take at every seventh pattern; None packs by best fit alone.
    """
    lengths = sorted((size for size, n in counts.items() if n), reverse=True)
    rest = sum(size * n for size, n in counts.items())
    done: list[tuple[int, Filling]] = []
    used = 0
    while lengths:
        largest = lengths[0]
        counts[largest] -= 1
        if swerve is None:
            filling = best_fit(lengths, counts, capacity - largest)
        else:
            options = quick_fillings(lengths, counts, capacity - largest)
            filling = options[min(swerve, len(options) - 1) if len(done) % 7 == 0 else 0]
        counts[largest] += 1
        chosen = (largest, *filling)
        times = min(counts[size] // chosen.count(size) for size in set(chosen))
        for size in chosen:
            counts[size] -= times
        lengths = [size for size in lengths if counts[size]]
        done.append((times, chosen))
        used += times
        rest -= times * sum(chosen)
        if used + -(-rest // capacity) >= limit:
            return []
    return done


def least_sequences(left: np.ndarray) -> int:
    """A number of sequences that no packing can beat; left: how many pieces there are of each length.

    Pieces over half the capacity need a sequence each.  For every length, those up to half the capacity
    that are no shorter must go beside long pieces that leave them room, or into further sequences.
    """
    capacity, half = len(left) - 1, (len(left) - 1) // 2
    long = left[half + 1:]
    beside = np.append(0, np.cumsum(long * np.arange(capacity - half - 1, -1, -1)))[::-1][:half + 1]
    short = np.cumsum((left[:half + 1] * np.arange(half + 1))[::-1])[::-1]
    return int(long.sum()) + max(0, -(-int((short - beside).max()) // capacity))


def _longer(sums: int, most: int) -> int:
    """The given sums, as bits, and all that are up to ``most`` longer."""
    reach = 0
    while reach < most:
        step = min(reach + 1, most - reach)
        sums |= sums << step
        reach += step
    return sums


def _dominated(filling: Filling, waste: int, spare: int) -> bool:
    """Whether a piece of the ``spare`` lengths (bits) could join the filling, or replace a shorter one or several."""
    one = some = several = 0  # sums of one piece, of one or more and of two or more
    for size in filling:
        several |= some << size
        one |= 1 << size
        some = one | several
    return bool(spare & (_longer(several | 1, waste) | (_longer(one << 1, waste - 1) if waste else 0)))


class _Search:
    """Looks for a packing into at most ``most`` sequences, in at most ``work`` steps."""

    def __init__(self, left: np.ndarray, most: int, work: int):
        self.left, self.capacity, self.most, self.work = left.copy(), len(left) - 1, most, work
        self.waste = most * self.capacity - int(left @ np.arange(len(left)))  # what may still be left empty

    def fillings(self, room: int) -> Iterator[tuple[Filling, int]]:
        """Undominated fillings of ``room`` with what they leave empty, least first."""
        sizes = np.flatnonzero(self.left[:room + 1]).tolist()
        counts = self.left[sizes].tolist()
        spare = sum(1 << size for size in sizes)
        dead = set()

        def exact(total: int, below: int) -> Iterator[Filling]:
            """Fillings of exactly ``total`` with the first ``below`` lengths."""
            below = min(below, bisect_left(sizes, total + 1))
            if (total, below) in dead:
                return
            found = False
            for k in range(below - 1, -1, -1):
                for times in range(min(total // sizes[k], counts[k]), 0, -1):
                    self.work -= 1
                    if self.work < 0:
                        return
                    rest = total - times * sizes[k]
                    for more in exact(rest, k) if rest else [()]:
                        found = True
                        yield (sizes[k],) * times + more
            if not found:
                dead.add((total, below))

        for waste in range(min(room, self.waste) + 1):
            for filling in exact(room - waste, len(sizes)) if waste < room else [()]:
                used_up = sum(1 << size for size in set(filling) if filling.count(size) == self.left[size])
                if not _dominated(filling, waste, spare & ~used_up):
                    yield filling, waste
            if self.work < 0:
                return

    def options(self, turns: int) -> Iterator[tuple[int, Filling, int, int]]:
        """How to go on: times, pieces, waste and how often the first choice may still be left."""
        largest = int(np.flatnonzero(self.left)[-1])
        self.left[largest] -= 1
        found = self.fillings(self.capacity - largest)
        first = True
        while True:
            filling, waste = next(found, (None, 0))
            self.left[largest] += 1
            if filling is None:
                return
            chosen = (largest, *filling)
            times = min(int(self.left[size]) // chosen.count(size) for size in set(chosen))
            times = min(times, self.waste // waste) if waste else times
            while times:
                if not first and not turns:
                    self.whole = False
                    return
                yield times, chosen, waste, turns - (not first)
                first = False
                times //= 2
            self.left[largest] -= 1

    def _apply(self, times: int, chosen: Filling, waste: int) -> None:
        for size in chosen:
            self.left[size] -= times
        self.waste -= times * waste
        self.most -= times

    def run(self) -> list[tuple[int, Filling]] | None:
        """Search with ever more turns away from the first choice, until no branch was left out for them."""
        turns, self.whole = 0, False
        while not self.whole and self.work >= 0:
            self.whole = True
            done = self._descend(turns)
            if done is not None:
                return done
            turns = 2 * turns + 1
        return None

    def _descend(self, turns: int) -> list[tuple[int, Filling]] | None:
        path, seen = [], {}
        waiting = [self.options(turns)]
        while waiting:
            step = next(waiting[-1], None) if self.work >= 0 else None
            if step is None:
                waiting.pop()
                if path:
                    times, chosen, waste = path.pop()
                    self._apply(-times, chosen, waste)
                continue
            *move, turns = step
            path.append(move)
            self._apply(*move)
            self.work -= NODE
            if not self.left.any():
                return [(times, chosen) for times, chosen, _ in path]
            state = xxhash.xxh3_128_digest(self.left.tobytes()), turns
            if seen.get(state, -1) >= self.most or least_sequences(self.left) > self.most:
                path.pop()
                self._apply(-move[0], *move[1:])
                continue
            seen[state] = self.most
            waiting.append(self.options(turns))
        return None


def plan(histogram: dict[int, int], capacity: int = CAPACITY, branches: int = 3,
         work: int = WORK) -> list[tuple[int, Filling]]:
    """Sequences as (how many, the lengths of their pieces) that hold every counted piece.

    The first packing is the best of ``branches`` quick passes, which differ in the fillings they take.
    The search then aims at the lower bound and, where it does not get there, halfway between what it could
    not reach and the best packing.  It misses a better packing only where it ends after ``work`` steps.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(histogram)] = list(histogram.values())
    aim = low = least_sequences(left)
    best = _complete(dict(histogram), capacity, None, 1 << 62)
    used = sum(times for times, _ in best)
    for branch in range(branches):
        if used > low:
            best = _complete(dict(histogram), capacity, branch, used) or best
            used = sum(times for times, _ in best)
    while low < used:
        found = _Search(left, aim, work).run()
        if found:
            best, used = found, sum(times for times, _ in found)
        else:
            low = aim + 1
        aim = (low + used) // 2
    return best


def _places(patterns: list[tuple[int, Filling]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their rank among all pieces of that length."""
    rows, ranks, first = [], {}, 0
    for times, filling in patterns:
        offset = 0
        for size in dict.fromkeys(filling):
            own = filling.count(size)
            start = ranks.get(size, 0)
            rows.append((size, start, own, first, offset))
            ranks[size] = start + own * times
            offset += own * size
        first += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "own", "sequence", "offset"), columns))


def _cut(tokenizer: str, capacity: int, end_id: int):
    def pieces(batches) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in slices(batches):
            ids, starts = encoder.encode(batch.column("text"))
            rows = []
            for k, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                rows += [(k, n, x, y - x, zlib.crc32(own[x:y])) for n, (x, y) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, *columns = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)),
                                              pa.array(piece.astype(np.int32)), *map(pa.array, columns)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its text's token ids and ``end_id``.  Only documents longer than ``capacity`` are
    cut, into full pieces behind a first one that may be shorter.  start counts the document's ids
    before the piece; a piece lies in its sequence from offset on, and the pieces leave no gap.  Null
    and empty texts are packed as a lone end id; repeated rows are packed as often as they occur.
    An empty table gives no pieces.
    """
    pieces = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("draw", draw(5, "doc_id", "piece", "ids_crc32")))
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan(histogram, capacity))

    def deal(batches):
        shift = np.int64(1) << np.int64(40)
        keys = places["length"] * shift + places["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "position"))
            at = np.searchsorted(keys, length * shift + rank, side="right") - 1
            behind = rank - places["rank"][at]
            sequence = places["sequence"][at] + behind // places["own"][at]
            offset = places["offset"][at] + behind % places["own"][at] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = running(pieces, ["length"], "draw", ["doc_id", "piece", "ids_crc32"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "position").mapInArrow(
        deal, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
