"""Sums over pairs of bounded lists, made inside tasks instead of as rows.

Counting the tracks that listeners share, or adding up the neighbours of everything a user played,
touches far more pairs than there are plays. As rows these pairs would all be shuffled. Here the short
lists are shuffled instead: a task receives the lists of one block, counts or adds with numpy and
returns only the best of each group.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run inside tasks; ship them by value so executors need only
# numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_AT_ONCE = 1 << 22


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each list starts (with the end)."""
    whole = column.combine_chunks()
    lengths = whole.value_lengths().to_numpy(zero_copy_only=False)
    return whole.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _slices(sizes: np.ndarray, most: int):
    """Bounds of runs of neighbouring groups with about ``most`` pairs in all, or one group."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield start, stop
        start = stop


def _first_per_group(group: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted ``group`` numbers, the places of the first ``k`` of each, and their ranks from 1."""
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    rank = np.arange(len(group)) - np.repeat(heads, np.diff(np.append(heads, len(group)))) + 1
    kept = np.flatnonzero(rank <= k)
    return kept, rank[kept]


def _contenders(group: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places that may be among the ``k`` best of their group; ``group`` is sorted."""
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    ends, keep = np.append(heads[1:], len(group)), np.ones(len(group), bool)
    for start, end in zip(heads.tolist(), ends.tolist()):
        if end - start > k:
            part = score[start:end]
            keep[start:end] = part >= np.partition(part, -k)[-k]
    return np.flatnonzero(keep)


def _by_number(numbers: np.ndarray) -> np.ndarray:
    """The stable sorting order of whole numbers; sorting them with their places is fastest."""
    n = len(numbers)
    if n and int(numbers.max()) < (1 << 62) // n:
        return np.sort(numbers * n + np.arange(n)) % n
    return np.argsort(numbers, kind="stable")


def _shared(k: int, blocks: int, skipped: list[int], most: int):
    """Cogroup body: for each item of one block, the ``k`` others that share most of its users."""
    result = pa.schema([("item_id", pa.int64()), ("similar_item_id", pa.int64()), ("together", pa.int64()),
                        ("product", pa.int64())])

    def run(key, lists, items):
        if lists.num_rows == 0:
            return result.empty_table()
        codes = _lists(items["codes"])[0]
        size = int(codes.max()) + 1
        ids, users = np.zeros(size, np.int64), np.zeros(size, np.int64)
        ids[codes], users[codes] = _lists(items["ids"])[0], _lists(items["users"])[0]
        flat, offsets = _lists(lists["codes"])
        own = np.flatnonzero((flat % blocks == key[0].as_py()) & ~np.isin(flat, skipped))
        own = own[np.argsort(flat[own], kind="stable")]
        row = np.searchsorted(offsets, own, side="right") - 1
        item, starts, sizes = flat[own].astype(np.int64), offsets[row], np.diff(offsets)[row]
        heads = np.flatnonzero(np.concatenate([[True], item[1:] != item[:-1]])) if len(item) else np.zeros(0, np.int64)
        bounds, found = np.append(heads, len(item)), []
        for first, last in _slices(np.add.reduceat(sizes, heads) if len(heads) else heads, most):
            here = slice(bounds[first], bounds[last])
            if last == first + 1:       # one item, perhaps with very many users: count in steps
                count = np.zeros(size, np.int64)
                for a, b in _slices(sizes[here], most):
                    part = slice(here.start + a, here.start + b)
                    count += np.bincount(flat[_ranges(starts[part], sizes[part])], minlength=size)
                other = np.flatnonzero(count)
                one, together = np.full(len(other), item[here.start]), count[other]
            else:
                pairs = np.repeat(item[here] * size, sizes[here]) + flat[_ranges(starts[here], sizes[here])]
                pairs.sort()
                at = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
                together = np.diff(np.append(at, len(pairs)))
                one, other = np.divmod(pairs[at], size)
            apart = one != other
            one, other, together = one[apart], other[apart], together[apart]
            product = users[one] * users[other]
            score = np.floor(together / np.sqrt(product) * 1e9 + 0.5)
            best = _contenders(one, score, k)
            best = best[np.lexsort((other[best], -score[best], one[best]))]
            best = best[_first_per_group(one[best], k)[0]]
            found.append((ids[one[best]], ids[other[best]], together[best], product[best]))
        columns = [np.concatenate(part) for part in zip(*found)] or [[]] * 4
        return pa.table([pa.array(col, field.type) for col, field in zip(columns, result)], schema=result)
    return run


def shared_users(history: DataFrame, k: int, entries_at_once: int = 1 << 26, most: int = PAIRS_AT_ONCE) -> DataFrame:
    """(item_id, similar_item_id, together, product): for each item, the ``k`` others with the highest cosine
    of their user sets, the number of users of both and the product of both items' users.

    ``history`` (user_id, item_id, item_code) holds a bounded number of rows per user. Each user's list goes
    to every block that has one of its items. Up to ``entries_at_once`` list entries a block may hold all lists,
    so there are few copies; beyond that there are more blocks, each with fewer lists. Items whose users alone
    would exceed that are few, and are counted as rows.
    """
    spark = history.sparkSession
    size = history.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("user_id").alias("users")).first()
    per_user = max(1, -(-size.n // max(1, size.users)))
    blocks = spark.sparkContext.defaultParallelism
    if size.n > entries_at_once:
        blocks = max(blocks, -(-size.n * per_user // entries_at_once))
    items = history.groupBy("item_id", "item_code").agg(F.count_distinct("user_id").alias("users"))
    hot = []
    if size.n > entries_at_once:
        hot = [r.item_code for r in items.where(F.col("users") > entries_at_once // per_user).collect()]
    lists = history.groupBy("user_id").agg(F.sort_array(F.collect_set("item_code")).alias("codes"))
    tail = F.array_except("codes", F.array(*map(F.lit, hot)).cast("array<int>"))
    left = lists.select("codes", F.explode(F.array_distinct(F.transform(tail, lambda c: c % blocks))).alias("block"))
    packed = items.groupBy(F.floor(F.col("item_code") / 4096)).agg(F.collect_list(F.struct("item_code", "item_id", "users")).alias("i"))
    right = packed.select(F.col("i.item_code").alias("codes"), F.col("i.item_id").alias("ids"), F.col("i.users").alias("users"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(
        _shared(k, blocks, hot, most), "item_id bigint, similar_item_id bigint, together bigint, product bigint")
    if not hot:
        return found
    pairs = (lists.select(F.explode(F.array_intersect("codes", F.array(*map(F.lit, hot)))).alias("item_code"), "codes")
             .select("item_code", F.explode("codes").alias("other")).where("item_code <> other")
             .groupBy("item_code", "other").agg(F.count(F.lit(1)).alias("together")))
    other = items.select(F.col("item_code").alias("other"), F.col("item_id").alias("similar_item_id"), F.col("users").alias("m"))
    return found.unionByName(pairs.join(items, "item_code").join(other, "other").select(
        "item_id", "similar_item_id", "together", (F.col("users") * F.col("m")).alias("product")))


def _summed(n: int, most: int):
    """Cogroup body: the ``n`` best unseen items of each user of one block."""
    result = pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("rank", pa.int32())])

    def run(key, users, table):
        if users.num_rows == 0 or table.num_rows == 0:
            return result.empty_table()
        order = np.argsort(table["key"].to_numpy())
        keys = table["key"].to_numpy()[order]
        near, near_at = _lists(table["ids"])
        sims = _lists(table["sims"])[0]
        ids, near = np.unique(near, return_inverse=True)
        user, (wanted, user_at), plays = users["user_id"].to_numpy(), _lists(users["keys"]), _lists(users["plays"])[0]
        seen, seen_at = _lists(users["seen"])
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        row = order[at]
        sizes = np.where(keys[at] == wanted, np.diff(near_at)[row], 0)
        total = np.concatenate([[0], np.cumsum(sizes)])
        found = []
        for first, last in _slices(np.diff(total[user_at]), most):
            part = slice(user_at[first], user_at[last])
            owner = np.repeat(np.arange(last - first), np.diff(user_at[first:last + 1])).astype(np.int64)
            places = _ranges(near_at[row[part]], sizes[part])
            if not len(places):
                continue
            pairs = np.repeat(owner, sizes[part]) * len(ids) + near[places]
            by_pair = _by_number(pairs)
            pairs, value = pairs[by_pair], (np.repeat(plays[part], sizes[part]) * sims[places])[by_pair]
            heads = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
            pairs, score = pairs[heads], np.add.reduceat(value, heads)
            old = seen[seen_at[first]:seen_at[last]]
            place = np.minimum(np.searchsorted(ids, old), len(ids) - 1)
            known = np.repeat(np.arange(last - first), np.diff(seen_at[first:last + 1])) * len(ids) + place
            new = ~np.isin(pairs, known[ids[place] == old])
            pairs, score = pairs[new], score[new]
            who, item = np.divmod(pairs, len(ids))
            compared = np.floor(score * 1e9 + 0.5)
            best = _contenders(who, compared, n)
            best = best[np.lexsort((item[best], -compared[best], who[best]))]
            kept, rank = _first_per_group(who[best], n)
            best = best[kept]
            found.append((user[first + who[best]], ids[item[best]], score[best], rank))
        columns = [np.concatenate(part) for part in zip(*found)] or [[]] * 4
        return pa.table([pa.array(col, field.type) for col, field in zip(columns, result)], schema=result)
    return run


def best_by_neighbors(counts: DataFrame, neighbors: DataFrame, seen: DataFrame, n: int,
                      most: int = PAIRS_AT_ONCE) -> DataFrame:
    """(user_id, item_id, score, rank): the ``n`` items outside ``seen`` with the highest sum of plays times
    similarity, ties by id.

    ``counts`` (user_id, key, plays) and ``neighbors`` (key, neighbor_id, sim) have whole numbers as keys.
    Users are dealt to one block per core, and each block receives the neighbour lists once.
    """
    blocks = counts.sparkSession.sparkContext.defaultParallelism
    played = counts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("key", "plays"))).alias("p"))
    known = seen.groupBy("user_id").agg(F.collect_set("item_id").alias("seen"))
    left = played.join(known, "user_id", "left").select(
        "user_id", F.col("p.key").cast("array<bigint>").alias("keys"), F.col("p.plays").alias("plays"),
        F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen"),
        F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"))
    lists = neighbors.groupBy("key").agg(F.collect_list(F.struct("neighbor_id", "sim")).alias("l"))
    right = lists.select(F.col("key").cast("bigint").alias("key"), F.col("l.neighbor_id").alias("ids"), F.col("l.sim").alias("sims"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(
        _summed(n, most), "user_id bigint, item_id bigint, score double, rank int")


def _closest(k: int, depth: int):
    """Cogroup body: the ``k`` items nearest to each group of one block, among those of one chunk."""
    def run(key, asked, table):
        result = pa.schema([pa.field("sig", asked.schema.field("sig").type), ("neighbor_id", pa.int64()), ("sim", pa.float64())])
        if asked.num_rows == 0 or table.num_rows == 0:
            return result.empty_table()
        (tags, at), weights, (ids, ids_at) = _lists(table["tags"]), _lists(table["weights"])[0], _lists(table["ids"])
        sizes, owner = np.diff(ids_at), np.repeat(np.arange(table.num_rows), np.diff(at))
        by_tag = np.argsort(tags, kind="stable")
        names, starts = np.unique(tags[by_tag], return_index=True)
        lists = {}
        for tag, part in zip(names.tolist(), np.split(by_tag, starts[1:])):
            who, weight = owner[part], weights[part]
            lists[tag] = who, weight, who[np.argpartition(-weight, depth)[:depth]] if len(who) > depth else who

        def bar(score, size):
            """The score of the k-th item, if there are so many."""
            order = np.argsort(-score)
            place = np.searchsorted(np.cumsum(size[order]), k)
            return score[order[place]] if place < len(order) else -np.inf

        (wanted, wanted_at), own_weights = _lists(asked["tags"]), _lists(asked["weights"])[0]
        total, found = np.zeros(table.num_rows), []
        for row in range(asked.num_rows):
            here = slice(wanted_at[row], wanted_at[row + 1])
            own = [(lists[t], x) for t, x in zip(wanted[here].tolist(), own_weights[here].tolist()) if t in lists]
            if not own:
                continue
            for (who, weight, _), x in own:
                total[who] += x * weight
            heads = np.unique(np.concatenate([head for (_, _, head), _ in own]))
            least = bar(total[heads], sizes[heads]) - 2e-9      # scores are compared after rounding to 9 places
            near = np.unique(np.concatenate([who[total[who] >= least] for (who, _, _), _ in own]))
            score = total[near]
            for (who, _, _), _ in own:
                total[who] = 0.0
            compared = np.floor(score * 1e9 + 0.5)
            kept = compared >= bar(compared, sizes[near])
            near, score, compared = near[kept], score[kept], compared[kept]
            items, size = ids[_ranges(ids_at[near], sizes[near])], sizes[near]
            best = np.lexsort((items, -np.repeat(compared, size)))[:k]
            found.append((np.full(len(best), row), items[best], np.repeat(score, size)[best]))
        if not found:
            return result.empty_table()
        rows, items, score = (np.concatenate(part) for part in zip(*found))
        return pa.table([asked["sig"].combine_chunks().take(pa.array(rows)), pa.array(items), pa.array(score)], schema=result)
    return run


def closest_groups(vectors: DataFrame, k: int, depth: int, ids_at_once: int = 1 << 22) -> DataFrame:
    """(sig, neighbor_id, sim): for each group of items with equal weights, at least its ``k`` items with the
    highest dot product, ties by id; only items that share a tag count.

    ``vectors`` (sig, tags, weights, ids) holds one row per group, with weights of 0 or more and the group's
    first ``k`` item ids. A task holds up to ``ids_at_once`` of these ids; beyond that there are more
    chunks, and each returns its own best.
    """
    count = vectors.agg(F.sum(F.size("ids"))).first()[0] or 0
    chunks, blocks = max(1, -(-count // ids_at_once)), 2 * vectors.sparkSession.sparkContext.defaultParallelism
    number = F.xxhash64("sig")
    left = vectors.select("sig", "tags", "weights", F.pmod(number, F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    # New names keep the columns of both sides apart.
    right = vectors.select(*(F.col(c).alias(c) for c in ("tags", "weights", "ids")),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.pmod(number, F.lit(chunks)).cast("int").alias("chunk"))
    sig = vectors.schema["sig"].dataType.simpleString()
    return left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInArrow(
        _closest(k, depth), f"sig {sig}, neighbor_id bigint, sim double")
