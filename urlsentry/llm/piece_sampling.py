"""Sampled segmentations of whole texts into vocabulary pieces, and their decoding.

All ways to cut a word into pieces form a lattice.  Segmentations of a text are
drawn without replacement by the Gumbel top-k trick: each gets a perturbed
log-probability, and the highest are wanted.  An A-star search finds them
without listing the rest.  What remains after a segmentation is taken falls
apart by the first piece that differs; the highest perturbed value in each part
can be drawn from the part's total probability, so the search opens the part
with the highest one next.  Random numbers come from a hash of the row's key,
so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import distinct_items, ragged, text_steps
from urlsentry.llm.token_counts import piece_model, safe_parts

#: Text whose lattice is held at a time.
LATTICE_BYTES = 2 << 20
#: Parts less likely than this, as a negative logarithm, can't be told from impossible ones.
NEGLIGIBLE = 100.0
#: Code points are below this.
CHARS = 0x110000
#: All bits of a 64-bit word.
WORD = (1 << 64) - 1


@dataclass
class Vocabulary:
    """A trie of pieces: sorted keys state * CHARS + code point, next states, and each state's piece and log-probability.

    ``starts`` has the next state of every code point at the root, 0 if none.
    """

    keys: np.ndarray
    nexts: np.ndarray
    starts: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    size: int
    byte_ids: list[int]
    byte_weight: float


@lru_cache(maxsize=2)
def vocabulary(path: str, sharpness: float) -> Vocabulary:
    """The trie of a model's pieces.

    Models of merges hold a piece's rank in place of a log-probability; by
    Zipf's law a piece's probability then falls with its rank.
    """
    model = piece_model(path)
    size = model.vocab_size()
    bytes_ = {model.id_to_piece(i): i for i in range(size) if model.is_byte(i)}
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in plain])
    if (score == np.round(score)).all():
        score = -np.log(2 - score)
    edges, found = {}, [(-1, 0.0)]
    for i, s in zip(plain, score.tolist()):
        state = 0
        for c in model.id_to_piece(i):
            key = state * CHARS + ord(c)
            if key not in edges:
                edges[key] = len(found)
                found.append((-1, 0.0))
            state = edges[key]
        found[state] = (i, sharpness * s)
    keys = np.array(sorted(edges), np.int64)
    nexts = np.array([edges[k] for k in keys.tolist()], np.int64)
    starts = np.zeros(CHARS, np.int32)
    starts[keys[keys < CHARS]] = nexts[keys < CHARS]
    return Vocabulary(keys, nexts, starts, np.array([x[0] for x in found], np.int64),
                      np.array([x[1] for x in found]), size, [bytes_.get(f"<0x{b:02X}>", model.unk_id()) for b in range(256)],
                      sharpness * float(score.min()) - 1)


@dataclass
class Lattice:
    """Edges of all words, sorted by the node they leave.

    Nodes are the characters of all words and each word's end.  ``upto`` is a
    node's number plus the share of its probability up to and with the edge.
    """

    first: np.ndarray
    bounds: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    share: np.ndarray
    upto: np.ndarray
    ends: np.ndarray


def build_lattice(words: pa.Array, vocab: Vocabulary) -> Lattice:
    """All pieces that match in each word, and the probability of each given what comes before it."""
    marked = ["▁" + w.replace(" ", "▁") for w in words.to_pylist()]
    chars = np.frombuffer("\x00".join([*marked, ""]).encode("utf-32-le", "surrogatepass"), np.int32)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked)) + 1
    first = np.cumsum(lengths) - lengths
    ends = np.zeros(len(chars), bool)
    ends[first + lengths - 1] = True
    to_end = np.repeat(first + lengths - 1, lengths) - np.arange(len(chars))
    to_end = to_end.astype(np.min_scalar_type(to_end.max(initial=0)))
    start, depth, found = np.flatnonzero(~ends).astype(np.int32), 0, []
    while len(start):
        if depth == 0:
            state = vocab.starts[chars[start]].astype(np.int64)
            hit = state > 0
            # a character without a piece is spelt in bytes
            lone = start[~hit | (vocab.piece[state] < 0)]
            spelt = 1 + (chars[lone] > 0x7F) + (chars[lone] > 0x7FF) + (chars[lone] > 0xFFFF)
            found.append((lone, 1, vocab.size + chars[lone], spelt * vocab.byte_weight))
        else:
            # a word's end is 0, which no piece holds
            key = state * CHARS + chars[start + depth]
            at = np.minimum(np.searchsorted(vocab.keys, key), len(vocab.keys) - 1)
            hit = vocab.keys[at] == key
            state = vocab.nexts[at]
        start, state, depth = start[hit], state[hit], depth + 1
        piece = vocab.piece[state]
        full = np.flatnonzero(piece >= 0)
        found.append((start[full], depth, piece[full], vocab.weight[state[full]]))
    # a node's edges lie side by side, longest first; it has one edge of a length at most
    n_edges = np.bincount(np.concatenate([x[0] for x in found]), minlength=len(chars))
    bounds = np.concatenate(([0], np.cumsum(n_edges)))
    source = np.repeat(np.arange(len(chars), dtype=np.int32), n_edges)
    target, piece, weight, free = np.empty_like(source), np.empty_like(source), np.empty(len(source)), bounds[:-1].copy()
    while found:
        start, length, pieces, weights = found.pop()
        at = free[start]
        target[at], piece[at], weight[at] = start + length, pieces, weights
        free[start] = at + 1
    # total probability from each node to its word's end, nearest nodes first
    total = np.zeros(len(chars))
    near = np.argsort(to_end, kind="stable")
    steps = np.searchsorted(to_end[near], np.arange(int(to_end.max(initial=0)) + 2))
    for a, b in zip(steps[1:-1], steps[2:]):
        nodes = near[a:b]
        count = bounds[nodes + 1] - bounds[nodes]
        edges = ragged(bounds[nodes], count)
        total[nodes] = np.logaddexp.reduceat(weight[edges] + total[target[edges]], np.cumsum(count) - count)
    share = np.exp(weight + total[target] - np.repeat(total, n_edges))
    running = np.concatenate(([0], np.cumsum(share)))
    upto = source + np.minimum(1, running[1:] - np.repeat(running[bounds[:-1]], n_edges))
    upto[bounds[1:][np.diff(bounds) > 0] - 1] = np.flatnonzero(np.diff(bounds)) + 1.0
    return Lattice(first, bounds, source, target, piece, share, upto, ends)


def uniform(*parts) -> np.ndarray | float:
    """Numbers between 0 and 1 from a hash of the parts: whole numbers, then arrays of them."""
    x = 0x243F6A8885A308D3
    for p in parts:
        if isinstance(p, np.ndarray):
            x = (p.astype(np.uint64) ^ np.uint64(x)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = x ^ (x >> np.uint64(31))
        else:
            x = (x ^ p) * 0x9E3779B97F4A7C15 & WORD
            x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & WORD
            x = x ^ (x >> 31)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53) if isinstance(x, np.ndarray) else ((x >> 11) + 0.5) / (1 << 53)


def draw(lattice: Lattice, words: np.ndarray, seeds: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """One segmentation of each word by its probability: edges, word by word, and each word's bounds among them."""
    node, alive, steps, length = lattice.first[words], np.arange(len(words)), [], np.zeros(len(words), np.int64)
    while len(alive):
        edge, wanted = lattice.bounds[node[alive]], node[alive] + uniform(sample, len(steps), seeds[alive])
        late = np.flatnonzero(lattice.upto[edge] < wanted)
        while len(late):
            edge[late] += 1
            late = late[lattice.upto[edge[late]] < wanted[late]]
        steps.append((alive, edge))
        reached = lattice.target[edge]
        node[alive], length[alive] = reached, len(steps)
        alive = alive[~lattice.ends[reached]]
    bounds = np.concatenate(([0], np.cumsum(length)))
    edges = np.empty(bounds[-1], np.int32)
    for n, (owner, edge) in enumerate(steps):
        edges[bounds[owner] + n] = edge
    return edges, bounds


def spell_out(pieces: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids with each character that has no piece replaced by its bytes, and the number of ids for each input piece."""
    count = np.ones(len(pieces), np.int64)
    lone = np.flatnonzero(pieces >= vocab.size)
    chars, code = np.unique(pieces[lone] - vocab.size, return_inverse=True)
    spelt = [[vocab.byte_ids[b] for b in chr(c).encode("utf-8", "surrogatepass")] for c in chars.tolist()]
    lengths = np.array([len(x) for x in spelt], np.int64)
    count[lone] = lengths[code]
    ids = np.repeat(pieces, count).astype(np.int32)
    if len(lone):
        starts = (np.cumsum(count) - count)[lone]
        table, first = np.concatenate(spelt), np.cumsum(lengths) - lengths
        ids[ragged(starts, lengths[code])] = table[ragged(first[code], lengths[code])]
    return ids, count


def gumbel(u):
    """Gumbel noise from a uniform number or an array of them."""
    return -np.log(-np.log(u))


def first_samples(lattice: Lattice, edges: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, k: int) -> Iterator[tuple]:
    """Take one segmentation of each text: its log-probability, perturbed value, and the best ``k`` parts of what remains.

    A part is given by its highest perturbed value and the place of the piece
    that differs.  ``bounds`` are the texts' bounds among the edges.
    """
    text, share, source = np.repeat(np.arange(len(seeds)), np.diff(bounds)), lattice.share[edges], lattice.source[edges]
    running = np.concatenate(([0.0], np.cumsum(np.log(share))))
    before = running[:-1] - running[bounds[:-1]][text]
    open_ = np.flatnonzero((before > -NEGLIGIBLE) & (lattice.bounds[source + 1] - lattice.bounds[source] > 1))
    text, value = text[open_], gumbel(uniform(seeds, 0, 1))
    places, mass = open_ - bounds[text], before[open_] + np.log(np.maximum(1 - share[open_], 1e-300))
    best = -np.logaddexp(-value[text], -(mass + gumbel(uniform(seeds[text], 1, 3, places))))
    order = np.lexsort((-best, text))
    starts = np.searchsorted(text, np.arange(len(seeds) + 1))
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        top = order[a:min(b, a + k)]
        yield float(running[bounds[i + 1]] - running[bounds[i]]), float(value[i]), list(zip(best[top].tolist(), places[top].tolist()))


def sample_text(lattice: Lattice, draws: list[tuple[np.ndarray, np.ndarray]], seed: int, k: int,
                first: tuple) -> list[tuple[np.ndarray, float, float, float]]:
    """Up to ``k`` distinct segmentations: edges, log-probability, perturbed value and log of the inclusion probability.

    ``draws`` are independent segmentations of the text, with the words'
    bounds.  The first is taken as it is, with what ``first_samples`` says of
    it; the others fill in what follows the piece that a part differs by.
    """
    logp, value, remaining = first
    taken = [(draws[0][0], logp, value)]
    parts = [(-best, (1 << 40) + p, draws[0], p, (int(draws[0][0][p]),)) for best, p in remaining]
    while parts and len(taken) < k:
        value, _, (old, words), at, barred = heapq.heappop(parts)
        value, (fresh, bounds) = -value, draws[len(taken)]
        word = int(np.searchsorted(words, at, side="right")) - 1
        head, node, step = [], int(lattice.source[old[at]]), 0
        while not head or not lattice.ends[node]:
            a, b = int(lattice.bounds[node]), int(lattice.bounds[node + 1])
            share = lattice.share[a:b]
            if not head:
                share = share.copy()
                share[np.array(barred) - a] = 0
            total = np.cumsum(share)
            edge = a + min(int(np.searchsorted(total, uniform(seed, len(taken), 2, step) * total[-1])), int(np.flatnonzero(share)[-1]))
            head.append(edge)
            node, step = int(lattice.target[edge]), step + 1
        edges = np.concatenate((old[:at], head, fresh[bounds[word + 1]:])).astype(np.int64)
        words = np.concatenate((words[:word + 1], at + len(head) + bounds[word + 1:] - bounds[word + 1]))
        share = lattice.share[edges]
        before = np.concatenate(([0.0], np.cumsum(np.log(share))))
        taken.append((edges, float(before[-1]), value))
        # what else there is: the same pieces up to some place and another one there; later
        # places, less likely than the first by more than a double can tell, never come first
        end = int(np.searchsorted(-before[:-1], NEGLIGIBLE - before[at]))
        places = np.arange(at, end)
        rest = 1 - share[at:end]
        rest[0] -= lattice.share[list(barred)].sum()
        source = lattice.source[edges[at:end]]
        others = lattice.bounds[source + 1] - lattice.bounds[source] - 1
        others[0] -= len(barred)
        open_ = others > 0
        places, mass = places[open_], before[at:end][open_] + np.log(np.maximum(rest[open_], 1e-300))
        best = -np.logaddexp(-value, -(mass + gumbel(uniform(seed, len(taken), 3, places))))
        for i in np.argsort(-best, kind="stable")[:k + 1 - len(taken)].tolist():
            p = int(places[i])
            heapq.heappush(parts, (-float(best[i]), len(taken) * (1 << 40) + p, (edges, words), p, ((*barred, int(edges[p])) if p == at else (int(edges[p]),))))
    limit = -parts[0][0] if parts else -np.inf
    # an item gets in if its own perturbed value exceeds that of the first one left out
    odds = lambda logp: 0.0 if limit == -np.inf else float(np.log(-np.expm1(-np.exp(min(logp - limit, 500.0))))) if logp - limit > -30 else logp - limit
    return [(edges, logp, value, odds(logp)) for edges, logp, value in taken]


def sample_segmentations(docs: DataFrame, samples: int = 2, sharpness: float = 1.0, model_path: str | None = None,
                         seed: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``samples`` distinct segmentations of every whole text, most highly perturbed first.

    Rows: ``key``, sample (from 1), ids, log_prob, perturbed and
    log_inclusion, the log of the chance to be among the samples given the
    first one left out.  A higher ``sharpness`` prefers likely pieces more.  A
    text with fewer segmentations gives all of them; a null or empty text gives
    one without ids.  Rows with equal key and text get equal samples.  Other
    columns are left out.  ``model_path`` must exist on every machine; by
    default it is piece_bpe_32k.model in the folder ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path, sharpness)
        for step in text_steps(batches, limit=LATTICE_BYTES):
            words, codes, bounds = distinct_items(safe_parts(step["text"]))
            empty = np.asarray(pc.equal(step["text"], ""))
            lattice = build_lattice(words, vocab)
            seeds = step["seed"].to_numpy().view(np.uint64)
            place = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
            of_word = (uniform(np.repeat(seeds, np.diff(bounds)), place) * (1 << 53)).astype(np.int64)
            draws = [draw(lattice, codes, of_word, r) for r in range(samples)]
            rows, chosen = [], []
            firsts = first_samples(lattice, draws[0][0], draws[0][1][bounds], seeds, samples)
            for i, (a, b, first) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), firsts)):
                own = [(e[w[a]:w[b]], w[a:b + 1] - w[a]) for e, w in draws]
                found = [(np.zeros(0, np.int64), 0.0, 0.0, 0.0)] if empty[i] else sample_text(lattice, own, int(seeds[i]), samples, first)
                for n, (edges, *numbers) in enumerate(found, 1):
                    rows.append((i, n, *numbers))
                    chosen.append(lattice.piece[edges])
            at, number, *numbers = (np.array(x) for x in zip(*rows))
            ids, count = spell_out(np.concatenate(chosen), vocab)
            ends = np.concatenate(([0], np.cumsum(count)))[np.cumsum([0, *map(len, chosen)])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([step["key"].take(pa.array(at)), pa.array(number, pa.int32()), lists, *map(pa.array, numbers)],
                                             ["key", "sample", "ids", "log_prob", "perturbed", "log_inclusion"])

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.lit(seed)).alias("seed"), F.col(text).alias("text"))
    found = rows.mapInArrow(sample, f"key {rows.schema['key'].dataType.simpleString()}, sample int, ids array<int>, "
                                    "log_prob double, perturbed double, log_inclusion double")
    return found.withColumnRenamed("key", key)


def decode_segmentations(rows: DataFrame, model_path: str | None = None, ids: str = "ids", out: str = "text") -> DataFrame:
    """Add the text that each row's ids stand for; null ids give a null text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("string")
    def decode(column):
        model = piece_model(path)
        return column.map(lambda x: None if x is None else model.decode(list(map(int, x))))

    return rows.withColumn(out, decode(F.col(ids)))
