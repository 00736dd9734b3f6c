"""How many members two sets have in common, for all sets that share any.

Counting shared members by joining the memberships with themselves sends every pair of sets that each
member is in, which a member of many sets turns into most of the work. Here blocks of whole sets meet
in tasks instead. A task counts only members that its sets share, and gives each pair once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

# Cells of the table of counts, and shared members counted in one step, that a task holds at a time.
CELLS = 1 << 22


def _shared(left: tuple, right: tuple, widths: tuple[int, int]):
    """Counts of shared members as tables (first row, rows x all right sets).

    Either side is (member number, set number) of each membership; the left ones in order of their sets,
    the right ones in order of their members.
    """
    (left_member, left_set), (right_member, right_set) = left, right
    rows, columns = widths
    starts = np.searchsorted(right_member, left_member)
    sizes = np.searchsorted(right_member, left_member, "right") - starts
    ends = np.cumsum(sizes)
    strip = max(1, CELLS // columns)
    for first in range(0, rows, strip):
        height = min(strip, rows - first)
        table = np.zeros(height * columns, np.int64)
        at, last = np.searchsorted(left_set, (first, first + height))
        while at < last:
            full = np.searchsorted(ends, ends[at] - sizes[at] + CELLS, "right")
            now = slice(at, max(at + 1, min(last, full)))
            n = sizes[now]
            places = np.arange(n.sum()) + np.repeat(starts[now] - np.cumsum(n) + n, n)
            table += np.bincount(np.repeat((left_set[now] - first) * columns, n) + right_set[places], minlength=len(table))
            at = now.stop
        yield first, table.reshape(height, columns)


def common_members(memberships: DataFrame, member: str, group: str, members_per_block: int = 1_000_000,
                   groups_per_block: int = 20_000, min_common: int = 1, nearest: int | None = None) -> DataFrame:
    """Pairs of different groups (bigint ``left_id``, ``right_id``; each pair once) with ``common`` >= ``min_common``.

    ``memberships`` holds each (member, group) pair once, without NULLs. With ``nearest``, a pair may be
    left out if both groups have at least that many others that are more alike: by common members over
    members of either, then by common members, then by the smaller id.

    A block has about ``members_per_block`` memberships and ``groups_per_block`` groups at most. Each group is
    sent whole to one task per block.
    """
    sets = reliable_checkpoint(memberships.groupBy(F.col(group).cast("bigint").alias("id")).agg(F.collect_list(member).alias("members")))
    total, groups = sets.agg(F.sum(F.size("members")), F.count(F.lit(1))).first()
    blocks = max(ceil((total or 0) / members_per_block), ceil(groups / groups_per_block), 1)
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("own")
    placed = sets.select("id", "members", own, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))

    def numbered(side: np.ndarray, of: np.ndarray, number: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        place = np.full(of.max() + 1, -1)
        place[side] = np.arange(len(side))
        held = np.flatnonzero(place[of] >= 0)
        columns = number[held], place[of[held]]
        by = np.argsort(columns[order], kind="stable")
        return columns[0][by], columns[1][by]

    def best(table: np.ndarray, size: np.ndarray, other_size: np.ndarray, other_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        alike = np.where(table >= min_common, table / (size[:, None] + other_size - table), 0)
        if nearest < alike.shape[1]:
            alike[alike < np.partition(alike, -nearest, axis=1)[:, -nearest, None]] = 0
        i, j = np.nonzero(alike)
        order = np.lexsort((other_id[j], -table[i, j], -alike[i, j], i))
        i, j = i[order], j[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < nearest
        return i[kept], j[kept]

    def count(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        first, second = key
        ids, own, sizes = part["id"].to_numpy(), part["own"].to_numpy(), part["members"].str.len().to_numpy()
        _, number = np.unique(np.concatenate(part["members"].to_list()), return_inverse=True)
        of = np.repeat(np.arange(len(ids)), sizes)
        sides = [np.flatnonzero(own == b) for b in (first, second)]
        found = []
        for a, b in [sides] if first == second or not nearest else [sides, sides[::-1]]:
            if not len(a) or not len(b):
                continue
            left, right = numbered(a, of, number, 1), numbered(b, of, number, 0)
            for row, table in _shared(left, right, (len(a), len(b))):
                rows = a[row:row + len(table)]
                if first == second:
                    table[np.arange(len(rows)), np.arange(row, row + len(rows))] = 0
                i, j = best(table, sizes[rows], sizes[b], ids[b]) if nearest else np.nonzero(table >= min_common)
                found.append(np.stack([ids[rows[i]], ids[b[j]], table[i, j]]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        pairs[:2].sort(axis=0)
        return pd.DataFrame(pairs.T, columns=["left_id", "right_id", "common"]).drop_duplicates()

    met = placed.groupBy(F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    return met.applyInPandas(count, "left_id bigint, right_id bigint, common bigint")
