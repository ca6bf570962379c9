"""Repeated passages across documents, from suffix arrays over shared stretches of text.

A passage of ``length`` bytes holds exactly one smallest hash among its runs of ``GRAM`` bytes,
wherever the passage stands.  Dealing text by that hash therefore brings all copies of a
passage to one task, in short segments, and text whose hashes occur only once stays where it
is.  Each task sorts the suffixes of its segments, takes the common-prefix intervals, and
keeps those whose occurrences differ in the byte to their left: the maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from continuum.llm.scan import groups_for, in_blocks, mix, range_hashes, range_hashes_in_runs, text_bytes, text_runs

GRAM = 18
BLOCK_BYTES, GROUP_BYTES = 12 << 20, 3 << 20
_LAST_ID = (1 << 63) - 1


def _ordered(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's ids (null ids last), bytes and offsets, in the same order each time."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, offsets, start = [np.zeros(0, np.uint8)], [np.zeros(1, np.int64)], 0
    for _, part, bounds in text_runs(docs.column("text").combine_chunks(), 1 << 40):
        data.append(part)
        offsets.append(bounds[1:] + start)
        start += len(part)
    return docs.column("doc_id").fill_null(_LAST_ID).to_numpy(), np.concatenate(data), np.concatenate(offsets)


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where the smallest hash of the next ``length`` bytes changes.

    Returns each segment's smallest hash, text, start in the text and number of passages that
    begin in it; neighbouring segments overlap by ``length - 1`` bytes.
    """
    width, found = length - GRAM + 1, []
    for row in np.array_split(np.arange(len(offsets) - 1), max(1, len(data) >> 20)):
        if not len(row) or offsets[row[-1] + 1] - offsets[row[0]] < length:
            continue
        first = offsets[row[0]]
        part, bounds = data[first:offsets[row[-1] + 1]], offsets[row[0]:row[-1] + 2] - first
        places = np.arange(len(part) - GRAM + 1)
        low = range_hashes(part, places, places + GRAM)
        step = 1
        while step < width:
            jump = min(step, width - step)
            low = np.minimum(low[:-jump], low[jump:])
            step += jump
        whose = np.repeat(row, np.diff(bounds))[:len(low)]
        whole = whose == np.repeat(row, np.diff(bounds))[length - 1:]
        new = np.concatenate(([True], (low[1:] != low[:-1]) | (whose[1:] != whose[:-1]) | ~whole[:-1]))
        since = np.arange(len(low)) - np.maximum.accumulate(np.where(new, np.arange(len(low)), 0))
        starts = np.flatnonzero(whole & (since % width == 0))
        ends = np.flatnonzero(~whole | new)
        after = np.append(ends, len(low))[np.searchsorted(ends, starts, "right")]
        found.append((low[starts], whose[starts], starts - bounds[whose[starts] - row[0]], np.minimum(after - starts, width)))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _groups_of(hashes: np.ndarray, groups: int) -> np.ndarray:
    return ((mix(hashes) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _split(group: np.ndarray, groups: int) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(group.astype(np.uint16) if groups < 1 << 16 else group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(groups + 1))
    return [(g, order[bounds[g]:bounds[g + 1]]) for g in np.flatnonzero(np.diff(bounds))]


def _bytes(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _joined(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype) for x in column.to_pylist()]


def _ask(docs: pa.Table, length: int, groups: int) -> pa.Table:
    """Send the smallest hashes of a block's segments to the tasks that compare them."""
    hashes = _segments(*_ordered(docs)[1:], length)[0]
    parts = _split(_groups_of(hashes, groups), groups)
    return pa.table({"block": pa.array([docs["block"][0].as_py()] * len(parts), pa.int32()), "group": pa.array([g for g, _ in parts], pa.int32()),
                     "hashes": _bytes(hashes[at].astype(np.uint32) for _, at in parts)})


def _answer(asked: pa.Table) -> pa.Table:
    """Mark the hashes that several segments have."""
    parts = _joined(asked["hashes"], np.uint32)
    values = np.concatenate(parts)
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    shared = np.zeros(len(values), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return pa.table({"block": asked["block"], "group": asked["group"],
                     "shared": _bytes(np.packbits(x) for x in np.split(shared, np.cumsum([len(p) for p in parts])[:-1]))})


def _send(docs: pa.Table, answers: pa.Table, length: int, groups: int) -> pa.Table:
    """Send the shared segments of a block with their documents and places; equal ones share their text."""
    out = {"block": [], "group": [], "ids": [], "rows": [], "starts": [], "texts": [], "sizes": [], "data": []}
    if len(docs):
        ids, data, offsets = _ordered(docs)
        hashes, rows, starts, passages = _segments(data, offsets, length)
        contents = range_hashes_in_runs(data, offsets[rows] + starts, offsets[rows] + starts + passages + length - 1)
        known = dict(zip(answers["group"].to_pylist(), _joined(answers["shared"], np.uint8), strict=True))
        for g, at in _split(_groups_of(hashes, groups), groups):
            at = at[np.unpackbits(known[g], count=len(at)).astype(bool)]
            if not len(at):
                continue
            begins, sizes = offsets[rows[at]] + starts[at], passages[at] + length - 1
            _, first, texts = np.unique(contents[at], return_index=True, return_inverse=True)
            begins, sizes = begins[first], sizes[first]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(begins - ends + sizes, sizes)
            for name, value in {"ids": ids[rows[at]], "rows": rows[at].astype(np.uint32), "starts": starts[at].astype(np.uint32),
                                "texts": texts.astype(np.uint32), "sizes": sizes.astype(np.uint8), "data": data[places]}.items():
                out[name].append(value.tobytes())
            out["block"].append(docs["block"][0].as_py())
            out["group"].append(g)
    return pa.table({k: pa.array(v, pa.int32() if k in ("block", "group") else pa.binary()) for k, v in out.items()})


def maximal_repeats(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats of at least ``length`` bytes, 8 or more, among segments of ``data``.

    Returns, for every occurrence, its repeat's number, segment, start in the segment and size.
    Suffixes are sorted with their common prefixes; intervals of each prefix length are closed
    for the whole array at once, longest first, as a stack would close them one by one.  An
    interval counts if the bytes before its suffixes differ or a segment begins there.
    """
    per = sizes - length + 1
    segment = np.repeat(np.arange(len(sizes)), per)
    begin = np.arange(len(segment)) - np.repeat(np.cumsum(per) - per, per)
    place, room = starts[segment] + begin, sizes[segment] - begin
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        eight[:len(data)] = eight[:len(data)] << np.uint64(8) | padded[k:k + len(data)]
    edges = [*range(0, length - 8, 8), length - 8]
    order = np.lexsort([eight[place + at] for at in reversed(edges)])
    near = np.ones(len(order) - 1, bool)
    for at in edges:
        words = eight[place[order] + at]
        near &= words[1:] == words[:-1]
    # Suffixes that share no passage with a neighbour leave before the rest is put in full order.
    kept = order[np.append(near, False) | np.insert(near, 0, False)]
    longest = int(sizes.max(initial=length))
    tail = [np.where(room[kept] > at, padded[np.minimum(place[kept] + at, len(data))].astype(np.int16), -1) for at in range(length, longest)]
    family = np.cumsum(np.insert(~near, 0, True))[np.append(near, False) | np.insert(near, 0, False)]
    again = np.lexsort([*reversed(tail), family]) if tail else np.arange(len(kept))
    kept, family, tail = kept[again], family[again], [t[again] for t in tail]
    common = np.where(family[1:] == family[:-1], length, 0)
    for step, t in enumerate(tail):
        common[(common == length + step) & (t[1:] == t[:-1]) & (t[1:] >= 0)] += 1
    before = np.where(begin[kept] > 0, data[np.maximum(place[kept] - 1, 0)].astype(np.int64), -1)
    changes = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0)))) if len(kept) else np.zeros(1, np.int64)
    lows, highs, depths = [], [], []
    index = np.arange(len(common))
    for depth in np.unique(common[common > 0])[::-1]:
        inside, here = common >= depth, np.flatnonzero(common == depth)
        low = np.maximum.accumulate(np.where(inside, -1, index))[here] + 1
        low = np.unique(low)
        stops = np.append(np.flatnonzero(~inside), len(common))
        high = stops[np.searchsorted(stops, low)]
        varied = changes[high] > changes[low]
        lows.append(low[varied])
        highs.append(high[varied])
        depths.append(np.full(int(varied.sum()), depth))
    if not lows:
        return (np.zeros(0, np.int64),) * 4
    low, high, depth = map(np.concatenate, (lows, highs, depths))
    count = high - low + 1
    repeat = np.repeat(np.arange(len(low)), count)
    member = kept[np.arange(len(repeat)) - np.repeat(np.cumsum(count) - count - low, count)]
    return repeat, segment[member], begin[member], depth[repeat]


def _compare(sent: pa.Table, length: int) -> pa.Table:
    """Find the maximal repeats of one task's segments and the bytes that later documents repeat."""
    ids, rows, starts, texts = (_joined(sent[k], t) for k, t in (("ids", np.int64), ("rows", np.uint32), ("starts", np.uint32), ("texts", np.uint32)))
    sizes = _joined(sent["sizes"], np.uint8)
    part = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    before = np.cumsum([0, *map(len, sizes)])
    texts = np.concatenate([t + b for t, b in zip(texts, before, strict=False)])
    ids, rows, starts, sizes = np.concatenate(ids), np.concatenate(rows), np.concatenate(starts), np.concatenate(sizes).astype(np.int64)
    data = np.frombuffer(b"".join(sent["data"].to_pylist()), np.uint8)
    ends = np.cumsum(sizes)
    # Equal segments are compared once; the smallest id that holds one stands for all.
    _, first, same = np.unique(range_hashes_in_runs(data, ends - sizes, ends), return_index=True, return_inverse=True)
    same = same[texts]
    lowest = np.full(len(first), _LAST_ID)
    np.minimum.at(lowest, same, ids)
    sizes = sizes[first]
    repeat, segment, begin, size = maximal_repeats(data, ends[first] - sizes, sizes, length)
    owner = np.full(int(repeat.max(initial=-1)) + 1, _LAST_ID)
    np.minimum.at(owner, repeat, lowest[segment])
    # The smallest id that holds each passage of a segment: a segment is itself a repeat wherever
    # it stands again, and each of its repeats covers a run of its passages.
    passages = sizes - length + 1
    base = np.cumsum(passages) - passages
    least = np.repeat(lowest, passages)
    covered = size - length + 1
    at = np.arange(int(covered.sum())) + np.repeat(base[segment] + begin - np.cumsum(covered) + covered, covered)
    np.minimum.at(least, at, np.repeat(owner[repeat], covered))
    whose = np.repeat(np.arange(len(first)), passages)
    opens = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (whose[1:] != whose[:-1]))))
    stops = np.append(opens[1:], len(least))
    bounds = np.searchsorted(whose[opens], np.arange(len(first) + 1))
    count = np.diff(bounds)[same]
    holder = np.repeat(np.arange(len(same)), count)
    found = np.arange(len(holder)) - np.repeat(np.cumsum(count) - count - bounds[same], count)
    later = least[opens[found]] < ids[holder]
    holder, found = holder[later], found[later]
    begin, size = opens[found] - base[whose[opens[found]]], stops[found] - opens[found] + length - 1
    cut = np.searchsorted(part[holder], np.arange(len(sent) + 1))
    spans = [slice(a, b) for a, b in zip(cut[:-1], cut[1:], strict=True)]
    return pa.table({"block": sent["block"], "rows": _bytes(rows[holder[s]] for s in spans),
                     "starts": _bytes((starts[holder[s]] + begin[s]).astype(np.uint32) for s in spans),
                     "sizes": _bytes(size[s].astype(np.uint8) for s in spans)})


def _remove(docs: pa.Table, repeats: pa.Table) -> pa.Table:
    """Take the repeated bytes out of a block's texts."""
    ids, data, offsets = _ordered(docs)
    change = np.zeros(len(data) + 1, np.int32)
    for rows, starts, sizes in zip(*(_joined(repeats[k], t) for k, t in (("rows", np.uint32), ("starts", np.uint32), ("sizes", np.uint8))), strict=True):
        at = offsets[rows] + starts
        np.add.at(change, at, 1)
        np.add.at(change, at + sizes, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
    removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[offsets]) for x in (gone, opens))
    kept = [data[a:b] if not r else data[a:b][~gone[a:b]] for a, b, r in zip(offsets[:-1], offsets[1:], removed, strict=True)]
    return pa.table({"doc_id": pa.array(ids, mask=ids == _LAST_ID), "n_bytes": np.diff(offsets), "n_removed": removed.astype(np.int64),
                     "n_spans": spans.astype(np.int64), "kept": pa.array([k.tobytes() for k in kept], pa.binary())})


def drop_repeats(docs: DataFrame, length: int = 50, digest: bool = False) -> DataFrame:
    """Remove every byte of ``text`` that lies in a passage which an earlier document also holds.

    A passage has ``length`` bytes of UTF-8, from ``GRAM`` to 128; earlier means a smaller ``doc_id``, null ids being
    last.  Passages are judged on the input, so what is removed elsewhere still counts.  Returns
    one row per input row, null texts read as empty: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes, or with ``digest`` their SHA-256
    in hex as ``kept_sha256``.  A removed run may split a character of several bytes.
    """
    size = text_bytes(docs)
    groups = groups_for(size, GROUP_BYTES)
    blocks = in_blocks(docs, groups_for(size, BLOCK_BYTES))
    asked = blocks.groupBy("block").applyInArrow(lambda t: _ask(t, length, groups), "block int, group int, hashes binary")
    answers = asked.groupBy("group").applyInArrow(_answer, "block int, group int, shared binary")
    sent = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _send(t, a, length, groups), "block int, group int, ids binary, rows binary, starts binary, texts binary, sizes binary, data binary")
    found = sent.groupBy("group").applyInArrow(lambda t: _compare(t, length), "block int, rows binary, starts binary, sizes binary")

    def finished(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        out = _remove(texts, repeats)
        if digest:
            out = out.drop(["kept"]).append_column("kept_sha256", pa.array([hashlib.sha256(k).hexdigest() for k in out["kept"].to_pylist()], pa.string()))
        return out

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        finished, f"doc_id long, n_bytes long, n_removed long, n_spans long, {'kept_sha256 string' if digest else 'kept binary'}")
