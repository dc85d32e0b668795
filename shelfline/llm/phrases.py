"""Set phrases: runs of words that occur together far more often than their parts occur apart.

Only the longest window from each word on is counted, padded where its piece of text ends.  Every shorter
phrase is the beginning of such windows, so that a ROLLUP over the windows' columns sums all lengths at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .words import LOWER, mix, slices, text_bytes

PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
BETWEEN_WORDS = PIECE_ENDS | np.isin(np.arange(256), [*b" \t"])
COUNTERS = 1 << 26
LINE = 1 << 16
TOP_GROUPS = 256


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of all texts in lower case; per occurrence its word, its text and its piece."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = ~BETWEEN_WORDS[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    first = np.flatnonzero(begins)
    ends = np.zeros(len(first) + 1, np.int32)
    if len(first):
        np.cumsum(np.add.reduceat(inside, first, dtype=np.int32), out=ends[1:])
    words = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    words = words.dictionary_encode()
    text = np.searchsorted(offsets, first, side="right") - 1
    return words.dictionary, words.indices.to_numpy().astype(np.int64), text, np.cumsum(PIECE_ENDS[data])[first] + text


class _Windows:
    """The longest windows of a batch of ``lang, text``, one from each word on.

    ``leads[k]`` numbers each window's word k in ``vocab``, from 1 on; 0 stands where the piece has no more words.
    """

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.vocab, codes, self.text, piece = _words(batch.column("text"))
        self.langs = batch.column("lang").dictionary_encode()
        self.leads = [codes + 1]
        for k in range(1, longest):
            lead = np.zeros(len(codes), np.int64)
            lead[:-k] = np.where(piece[k:] == piece[:-k], codes[k:] + 1, 0)
            self.leads.append(lead)

    def lang(self) -> np.ndarray:
        return self.langs.indices.to_numpy().astype(np.int64)[self.text]

    def counters(self):
        """For 2 words, 3 words and so on: the counter of each window's beginning, and whether it has so many words."""
        names = [xxhash.xxh3_64_intdigest(lang) for lang in self.langs.dictionary.to_pylist()]
        hashes = np.array([0, *map(xxhash.xxh3_64_intdigest, self.vocab.to_pylist())], np.uint64)
        total = np.array(names, np.uint64)[self.lang()]
        total = mix(total + hashes[self.leads[0]])
        for lead in self.leads[1:]:
            total = mix(total + hashes[lead])
            yield (total % np.uint64(COUNTERS)).astype(np.uint32), lead > 0


def _tally(longest: int):
    """A function from batches of ``lang, text`` to how often each counter is met, in lines of LINE counters."""
    def tallied(batches):
        seen = np.zeros(COUNTERS, np.uint8)
        for batch in slices(batches, max_bytes=1 << 20):
            for counter, real in _Windows(batch, longest).counters():
                met, times = np.unique(counter[real], return_counts=True)
                seen[met] = np.minimum(seen[met] + times, 255)
        for line in range(COUNTERS // LINE):
            own = seen[line * LINE:(line + 1) * LINE]
            if own.any():
                yield pa.RecordBatch.from_pydict({"line": pa.array([line], pa.int32()),
                                                  "times": [pa.compress(own.tobytes(), "zstd", asbytes=True)]})
    return tallied


def _often(least: int):
    """A function that adds up lines and marks the counters met ``least`` times (255 is as far as they count)."""
    def marked(batches):
        total = {}
        for batch in batches:
            for line, times in zip(*(column.to_pylist() for column in batch.columns)):
                times = np.frombuffer(pa.decompress(times, LINE, "zstd"), np.uint8)
                own = total.setdefault(line, np.zeros(LINE, np.uint8))
                own += np.minimum(times, 255 - own)
        for line, own in total.items():
            yield pa.RecordBatch.from_pydict({"line": pa.array([line], pa.int32()),
                                              "often": [np.packbits(own >= min(least, 255)).tobytes()]})
    return marked


def frequent_beginnings(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit for each counter: unset if no phrase of two or more words that falls on it occurs ``least`` times.

    Phrases share a fixed number of counters, so the result has the same size for every corpus.
    """
    lines = (texts.mapInArrow(_tally(longest), "line int, times binary").repartition("line")
             .mapInArrow(_often(least), "line int, often binary").toArrow())
    bits = np.zeros((COUNTERS // LINE, LINE // 8), np.uint8)
    for line, often in zip(lines["line"].to_pylist(), lines["often"]):
        bits[line] = np.frombuffer(often.as_buffer(), np.uint8)
    return bits.ravel()


def count_windows(longest: int, often):
    """A function from batches of ``lang, text`` to their distinct windows with the number of occurrences.

    Columns ``w1`` to ``w<longest>`` hold the words, the empty string where the piece has no more.  A window also
    ends where ``often``, a broadcast of frequent_beginnings, shows that no frequent phrase reaches further.
    """
    names = ["lang", *(f"w{k + 1}" for k in range(longest))]

    def counted(batches):
        for batch in slices(batches, max_bytes=1 << 20):
            windows = _Windows(batch, longest)
            if not len(windows.text):
                continue
            on = np.ones(len(windows.text), bool)
            for lead, (counter, _) in zip(windows.leads[1:], windows.counters()):
                on &= (often.value[counter >> 3] >> (7 - (counter & 7)).astype(np.uint8) & 1).astype(bool)
                lead *= on
            key, kinds, words = windows.lang(), len(windows.langs.dictionary), len(windows.vocab) + 1
            for lead in windows.leads:
                if kinds * words >= 1 << 62:  # number the distinct beginnings anew, so that keys fit
                    kept, key = np.unique(key, return_inverse=True)
                    kinds = len(kept)
                key, kinds = key * words + lead, kinds * words
            _, where, counts = np.unique(key, return_index=True, return_counts=True)
            padded = pa.concat_arrays([pa.array([""]), windows.vocab])
            yield pa.RecordBatch.from_arrays(
                [windows.langs.dictionary.take(windows.langs.indices.take(pa.array(windows.text[where]))),
                 *(padded.take(pa.array(lead[where])) for lead in windows.leads), pa.array(counts)],
                [*names, "times"])
    return counted


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang, size, phrase, times`` of all phrases up to ``longest`` words that occur ``least`` times or more.

    Each lang also has a row of size 0, with an empty phrase and the number of all its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    often = docs.sparkSession.sparkContext.broadcast(frequent_beginnings(texts, longest, least))
    names = [f"w{k + 1}" for k in range(longest)]
    windows = texts.mapInArrow(count_windows(longest, often),
                               f"lang string, {', '.join(f'{n} string' for n in names)}, times long")
    columns, real = ", ".join(names), " and ".join(f"{n} is distinct from ''" for n in names)
    return docs.sparkSession.sql(
        f"""select lang, size(words) size, concat_ws(' ', words) phrase, times
            from (select lang, array_compact(array({columns})) words, sum(times) times
                  from {{windows}} group by lang, rollup({columns}) having {real})
            where times >= {least} or size(words) = 0""", windows=windows)


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """Each lang's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A text falls into pieces at ``. , ; : ! ?`` and line ends; phrases are runs of 2 to ``longest`` words within
    a piece, A-Z in lower case.  a counts the phrase, l and r the two parts of the cut at which it holds together
    worst, n all words.  score is a million where the parts occur only together.  Phrases that stand inside a longer
    one in at least ``inside`` percent of cases are left out.  Ties go to the more frequent phrase, then to the first
    in byte order.  Documents without lang share the lang ``und``; null and empty texts have no words; repeated rows
    count again.  An empty table, or one without a phrase that occurs ``least`` times, gives no rows.
    """
    counts = checkpointed(phrase_counts(docs, longest, least))
    phrases = counts.filter("size >= 2").withColumn("words", F.split("phrase", " "))
    part = counts.select("lang", "phrase", "times")
    cuts = (phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("first", F.expr("concat_ws(' ', slice(words, 1, cut))"))
            .withColumn("rest", F.expr("concat_ws(' ', slice(words, cut + 1, size))"))
            .join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr("cast(times as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))")))
    scored = (cuts.groupBy("lang", "phrase", F.col("times").alias("a"))
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("lang", "phrase", "a", "worst.*"))
    longer = (phrases.filter("size >= 3").withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
              .withColumn("start", F.explode(F.expr("sequence(1, size - length + 1)")))
              .groupBy("lang", F.expr("concat_ws(' ', slice(words, start, length))").alias("phrase"))
              .agg(F.max("times").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .filter(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside}")
            .withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS))))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = (kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order)))
            .filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top))
    words = counts.filter("size = 0").select("lang", F.col("times").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                           "score")
