"""Regression trees over the rows of one task.

A set of trees is two arrays: the number of each tree's root, and the nodes. A row goes
``left`` where its ``feature`` is at most ``threshold``; a leaf leads to itself.
"""

from __future__ import annotations

import io
import zlib

import numpy as np

NODES = np.dtype([("feature", "i4"), ("left", "i4"), ("right", "i4"), ("threshold", "f8"), ("value", "f8")])
MOST_BINS = 64
#: Numbers that the search for a split handles at once, so that they stay in a core's cache.
BLOCK = 1 << 14


def _bytewise(values: np.ndarray) -> np.ndarray:
    """All first bytes, then all second bytes and so on, which compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)


def packed(nodes: np.ndarray) -> bytes:
    """Nodes without what follows from the rest, compressed. A fully grown forest has more nodes than
    its training rows have numbers, so their size decides what storing and moving it costs.

    A node's right child follows its left one. Only inner nodes have a threshold and only leaves
    a value that counts; equal ones are written once."""
    inner = nodes["left"] != np.arange(len(nodes))
    columns = [np.where(inner, nodes["feature"], -1).astype(np.int32), np.diff(nodes["left"][inner], prepend=np.int32(0))]
    for numbers in (nodes["threshold"][inner], nodes["value"][~inner]):
        distinct, place = np.unique(numbers, return_inverse=True)
        columns += [distinct, place.astype(np.int32)]
    out = io.BytesIO()
    for column in columns:
        np.save(out, _bytewise(column), allow_pickle=False)
    return zlib.compress(out.getvalue(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The nodes that ``packed`` wrote; inner ones have no value."""
    source = io.BytesIO(zlib.decompress(data))
    feature, left, cuts, cut, values, value = (
        np.ascontiguousarray(np.load(source).T).reshape(-1).view(kind) for kind in ("i4", "i4", "f8", "i4", "f8", "i4"))
    nodes = _leaves(0, np.zeros(len(feature)))
    inner = feature >= 0
    nodes["feature"][inner], nodes["threshold"][inner], nodes["value"][~inner] = feature[inner], cuts[cut], values[value]
    nodes["left"][inner] = np.cumsum(left, dtype=np.int32)
    nodes["right"][inner] = nodes["left"][inner] + 1
    return nodes


def _leaves(first: int, values: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(values), NODES)
    nodes["left"] = nodes["right"] = first + np.arange(len(values))
    nodes["threshold"], nodes["value"] = np.inf, values
    return nodes


def grow_forest(x: np.ndarray, y: np.ndarray, seeds: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """One fully grown tree on a bootstrap sample for each seed. All trees grow together, level
    by level; every feature is tried at every split, and growth ends where no split helps."""
    m, trees = len(y), len(seeds)
    drawn = [np.bincount(np.random.default_rng(s).integers(0, m, m), minlength=m) for s in seeds]
    row = np.concatenate([np.flatnonzero(d) for d in drawn])
    weight = np.concatenate([d[d > 0] for d in drawn]).astype(float)
    node = np.repeat(np.arange(trees), [np.count_nonzero(d) for d in drawn])
    ranked = [np.unique(column, return_inverse=True) for column in x.T]
    # Each feature's rows by node and value; later levels only part them by their new nodes.
    orders = [np.lexsort((ranks[row], node)) for _, ranks in ranked]
    centre = y.mean()
    around = y - centre
    least_gain = 1e-12 * (around @ around) / m
    levels, first = [], 0
    while True:
        size, pull = np.bincount(node), weight * around[row]
        total, sums = np.bincount(node, weight), np.bincount(node, pull)
        starts = np.cumsum(size) - size
        level = _leaves(first, centre + sums / total)
        levels.append(level)
        best, split = np.full(len(size), least_gain), np.zeros(len(size), bool)
        owner, worth = np.repeat(np.arange(len(size)), size), sums**2 / total
        for feature, (values, ranks) in enumerate(ranked):
            order = orders[feature]
            rank = ranks[row[order]]
            edge = np.flatnonzero((owner[:-1] == owner[1:]) & (rank[:-1] != rank[1:]))
            if not len(edge):
                continue
            ahead_weight, ahead_pull = (np.concatenate([[0.0], np.cumsum(v[order])]) for v in (weight, pull))
            at = owner[edge]
            left_weight = ahead_weight[edge + 1] - ahead_weight[starts[at]]
            left_pull = ahead_pull[edge + 1] - ahead_pull[starts[at]]
            gain = (left_pull**2 / left_weight + (sums[at] - left_pull) ** 2 / (total[at] - left_weight)
                    - worth[at])
            begin = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            most = np.maximum.reduceat(gain, begin)
            hits = np.flatnonzero(gain == np.repeat(most, np.diff(np.r_[begin, len(at)])))
            chosen = edge[hits[np.searchsorted(hits, begin)]]
            better = most > best[at[begin]]
            which, chosen = at[begin][better], chosen[better]
            low, high = values[rank[chosen]], values[rank[chosen + 1]]
            middle = low + (high - low) / 2
            best[which], split[which] = most[better], True
            level["feature"][which], level["threshold"][which] = feature, np.where(middle < high, middle, low)
        first += len(level)
        if not split.any():
            return np.arange(trees, dtype=np.int32), np.concatenate(levels)
        child = 2 * (np.cumsum(split) - 1)
        level["left"][split], level["right"][split] = first + child[split], first + child[split] + 1
        kept = split[node]
        place = np.cumsum(kept) - 1
        row, weight, node = (v[kept] for v in (row, weight, node))
        node = child[node] + (x[row, level["feature"][node]] > level["threshold"][node])
        # Numbers of 16 bits are sorted in linear time.
        short = node.astype(np.uint16) if 2 * np.count_nonzero(split) <= 1 << 16 else node
        orders = [order[np.argsort(short[order], kind="stable")] for order in (place[o[kept[o]]] for o in orders)]


def grow_boosted(x: np.ndarray, y: np.ndarray, rounds: int, rate: float, depth: int, least_rows: int = 1,
                 rows_share: float = 1.0, features_share: float = 1.0, held_out: float = 0.0, patience: int = 20,
                 seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Trees of at most ``depth`` levels, each fitted to what the ones before leave over, on
    histograms of at most ``MOST_BINS`` bins. The first tree is the mean.

    With ``held_out``, that share of the last rows is not learnt from: growth stops when their error
    has not fallen for ``patience`` trees, and the trees after the lowest error go."""
    m, features = x.shape
    learnt = m - int(held_out * m)
    rng = np.random.default_rng(seed)
    cuts = []
    for column in x.T:
        values = np.unique(column[:learnt])
        if len(values) > MOST_BINS:
            values = np.unique(np.quantile(column[:learnt], np.linspace(0, 1, MOST_BINS), method="nearest"))
        cuts.append(values[:-1] + np.diff(values) / 2)
    bins = max(len(c) for c in cuts) + 1
    code = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    edges = np.full((features, bins), np.inf)
    for f, c in enumerate(cuts):
        edges[f, : len(c)] = c
    inner = 2**depth - 1
    heap = np.arange(inner)
    mean = y[:learnt].mean()
    left_over = y - mean
    found = [_leaves(0, np.array([mean]))]
    losses = [np.mean(left_over[learnt:] ** 2)] if learnt < m else []
    everything = np.arange(learnt)
    for n in range(rounds):
        first = 1 + n * (2 * inner + 1)
        tree = _leaves(first, np.zeros(2 * inner + 1))
        tree["left"][:inner], tree["right"][:inner] = first + 2 * heap + 1, first + 2 * heap + 2
        used = np.flatnonzero(rng.random(learnt) < rows_share) if rows_share < 1 else everything
        tried = rng.permutation(features)[: max(1, round(features_share * features))]
        if not len(used):
            found.append(tree)
            continue
        node = np.zeros(m, np.int64)
        for level, (at, feature, cut) in enumerate(_splits(code, left_over, used, tried, bins, depth, max(1, least_rows))):
            width, offset = 2**level, 2**level - 1
            tree["feature"][offset + at], tree["threshold"][offset + at] = feature, edges[feature, cut]
            column, most = np.zeros(width, np.int64), np.full(width, bins)
            column[at], most[at] = feature, cut
            node = 2 * node + (code[column[node], np.arange(m)] > most[node])
        node <<= depth - 1 - level
        count = np.bincount(node[used], minlength=inner + 1)
        values = rate * np.bincount(node[used], left_over[used], inner + 1) / np.maximum(count, 1)
        tree["value"][inner:] = values
        left_over = left_over - values[node]
        found.append(tree)
        if losses:
            losses.append(np.mean(left_over[learnt:] ** 2))
            if n >= patience + (best := int(np.argmin(losses))):
                found = found[: best + 1]
                break
    roots = np.r_[0, 1 + np.arange(len(found) - 1) * (2 * inner + 1)].astype(np.int32)
    return roots, np.concatenate(found)


def _splits(code: np.ndarray, y: np.ndarray, used: np.ndarray, tried: np.ndarray, bins: int, depth: int, least_rows: int):
    """The best splits of one tree, level by level: numbers of the nodes that split, their features
    and last bins to the left. Ends early when no node can split any more.

    Only rows of nodes that can still split are counted: one that found no split finds none later,
    and one with fewer than twice ``least_rows`` rows has none."""
    place = code[tried, : len(used)] if len(used) == used[-1] + 1 else code[np.ix_(tried, used)]
    place += np.arange(len(tried))[:, None] * bins
    one, rest, where = code[0, used], y[used], np.zeros(len(used), np.int64)
    at, total = np.zeros(1, np.int64), np.array([float(len(used))])
    for level in range(depth):
        nodes = len(at)
        every = np.arange(nodes)
        sums = np.bincount(where * bins + one, rest, nodes * bins).reshape(nodes, bins).sum(axis=1)
        most, choice, left = np.full(nodes, -np.inf), np.zeros(nodes, np.int64), np.zeros(nodes)
        step = max(1, BLOCK // max(nodes * bins, len(where)))
        for start in range(0, len(tried), step):
            part = place[start : start + step]
            span = len(part) * bins
            key, weight = (part + (where * span - start * bins)).ravel(), np.empty(part.shape)
            weight[:] = rest
            ahead = np.bincount(key, minlength=nodes * span).reshape(nodes, -1, bins).cumsum(axis=2).astype(float)
            before = np.bincount(key, weight.ravel(), nodes * span).reshape(nodes, -1, bins).cumsum(axis=2)
            after = total[:, None, None] - ahead
            gain = sums[:, None, None] - before
            with np.errstate(divide="ignore", invalid="ignore"):
                gain *= gain
                gain /= after
                before *= before
                before /= ahead
                gain += before
            gain[np.minimum(ahead, after) < least_rows] = -np.inf
            gain = gain.reshape(nodes, span)
            first = gain.argmax(axis=1)
            here = gain[every, first]
            more = here > most
            most[more], choice[more] = here[more], first[more] + start * bins
            left[more] = ahead.reshape(nodes, span)[every, first][more]
        better = most > sums**2 / total * (1 + 1e-12)
        column, cut = choice // bins, choice % bins
        yield at[better], tried[column[better]], cut[better]
        if level == depth - 1:
            return
        sizes = np.array([left, total - left]).T
        lives = (better[:, None] & (sizes >= 2 * least_rows)).ravel()
        if not lives.any():
            return
        side = 2 * where + (place[column[where], np.arange(len(where))] > choice[where])
        at, total = (2 * at[:, None] + [0, 1]).ravel()[lives], sizes.ravel()[lives]
        if lives.all():
            where = side
            continue
        kept = np.flatnonzero(lives[side])
        where = (np.cumsum(lives) - 1)[side[kept]]
        place, one, rest = place.take(kept, axis=1), one[kept], rest[kept]


def summed(roots: np.ndarray, nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The sum over all trees of each row's leaf."""
    feature, left, right, threshold, value = (np.ascontiguousarray(nodes[c]) for c in ("feature", "left", "right", "threshold", "value"))
    out, step = np.empty(len(x)), max(1, 4 * BLOCK // len(roots))
    for start in range(0, len(x), step):
        part = x[start : start + step]
        numbers = part.ravel()
        node = np.repeat(roots[None], len(part), axis=0)
        row = np.arange(len(part))[:, None] * part.shape[1]
        while True:
            after = np.where(numbers.take(row + feature.take(node)) <= threshold.take(node), left.take(node), right.take(node))
            if (after == node).all():
                break
            node = after
        out[start : start + step] = value.take(node).sum(axis=1)
    return out
