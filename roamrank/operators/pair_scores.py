"""Scores of profiles against every area, computed in blocks inside each task.

The cost that grows is profiles × areas.  Spark deals out the profiles; a task
scores a few of them at a time against all areas as numpy arrays and returns
only what is asked for: the best areas, ranks, quantiles, or every score.  So
pairs that are not part of the result never become rows, and none is sorted or
shuffled.  The catalogue has one row per area and goes to every task, as in a
broadcast join.

The arithmetic follows ``scoring.cosine_column`` and ``scoring.bonus_columns``
term by term, so both give the same numbers to the last bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roamrank import spec
from roamrank.operators.explain import CON_MAX_VALUE, PRO_MIN_VALUE, PROS_CONS_CUT
from roamrank.session import spread

# Pairs scored at a time: a few arrays of this many numbers stay in a core's cache.
BLOCK_PAIRS = 1 << 14
FLAGS = ["climate_warm", "user_is_russian", "needs_banking_access", "has_eu_visa"]
BONUSES = ["climate_bonus", "language_bonus", "ru_visa_bonus", "ru_sanctions_penalty", "ru_banking_bonus"]


def _numbers(column: pa.Array) -> np.ndarray:
    """A numeric column as doubles, null as NaN."""
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _truths(column: pa.Array) -> np.ndarray:
    return column.fill_null(False).to_numpy(zero_copy_only=False)


def rounded(values: np.ndarray, digits: int) -> np.ndarray:
    """``functions.columns.round_half_even`` of an array."""
    scale = float(10**digits)
    return np.rint(values * scale) / scale


class Areas:
    """A scoring catalogue as arrays, areas in ascending order of their codes."""

    def __init__(self, table: pa.Table, features: Sequence[str]):
        table = table.take(pc.sort_indices(table["area_code"]))
        table = {c: pa.concat_arrays([pa.array([], table[c].type), *table[c].chunks]) for c in table.column_names}
        self.codes = table["area_code"]
        self.x = [_numbers(table[f"x_{f}"]) for f in features]
        self.raw = {f: _numbers(table[f"raw_{f}"]) for f in spec.SCORING_FEATURES}
        self.afford_from = _numbers(table["tier_min"])
        warm = _truths(table["area_warm"])
        visa_free, schengen, sanctions, banking = (_numbers(table[f"r_{f}"]) for f in ("ru_visa_free", "schengen", "ru_sanctions_risk", "ru_banking_access"))
        visa = np.where(visa_free > 0.5, spec.RU_VISA_FREE_BONUS, 0.0)
        none = np.zeros(len(visa))
        # Rows to pick by what a profile says.
        self.climate = np.stack([none, np.where(warm, spec.CLIMATE_BONUS, 0.0)])
        self.visa = np.stack([none, visa + np.where((schengen > 0.5) & (visa_free < 0.5), spec.RU_SCHENGEN_PENALTY, 0.0), visa])
        self.sanctions = np.stack([none, np.nan_to_num(spec.RU_SANCTIONS_FACTOR * sanctions) + 0.0])
        self.banking = np.stack([none, np.nan_to_num(spec.RU_BANKING_FACTOR * banking)])
        spoken = table["area_languages"].to_pylist()
        # as float32, so that a product of matrices counts shared languages
        self.languages = pa.array(sorted({x for area in spoken for x in area or () if x is not None}), pa.string())
        self.speaks = np.array([[x in (area or ()) for area in spoken] for x in self.languages.to_pylist()], dtype=np.float32).reshape(-1, len(spoken))


@dataclass
class Block:
    """Scores of some profiles (rows) against all areas (columns)."""

    profiles: pa.RecordBatch
    areas: Areas
    features: Sequence[str]
    weights: str

    @cached_property
    def affordable(self) -> np.ndarray:
        return _numbers(self.profiles["tier"])[:, None] >= self.areas.afford_from

    @cached_property
    def base_sim(self) -> np.ndarray:
        """Weighted cosine; 0 when either norm is 0."""
        shape = (self.profiles.num_rows, len(self.areas.codes))
        num, norm_sq, term = np.zeros(shape), np.zeros(shape), np.empty(shape)
        norm_u = np.zeros(shape[0])
        for f, x in zip(self.features, self.areas.x):
            w, u = _numbers(self.profiles[f"{self.weights}{f}"]), _numbers(self.profiles[f"u_{f}"])
            ww = w * w
            norm_u += ww * u * u
            num += np.multiply((ww * u)[:, None], x, out=term)
            np.multiply(ww[:, None], x, out=term)
            norm_sq += np.multiply(term, x, out=term)
        norm = np.sqrt(norm_u)[:, None] * np.sqrt(norm_sq, out=norm_sq)
        return np.divide(num, norm, out=np.zeros(shape), where=norm != 0)

    @cached_property
    def bonuses(self) -> dict[str, np.ndarray]:
        """Climate, language and passport terms."""
        warm, russian, banking, eu_visa = (_truths(self.profiles[f]).astype(int) for f in FLAGS)
        languages = self.profiles["languages"]
        known = np.zeros((self.profiles.num_rows, len(self.areas.languages)), dtype=np.float32)
        of = pc.index_in(languages.flatten(), value_set=self.areas.languages)
        at = np.asarray(pc.list_parent_indices(languages))
        found = np.asarray(of.is_valid())
        known[at[found], np.asarray(of.drop_null())] = 1
        return {
            "climate_bonus": self.areas.climate[warm],
            "language_bonus": np.where(known @ self.areas.speaks > 0, spec.LANGUAGE_BONUS, 0.0),
            "ru_visa_bonus": self.areas.visa[russian * (1 + eu_visa)],
            "ru_sanctions_penalty": self.areas.sanctions[russian],
            "ru_banking_bonus": self.areas.banking[russian * banking],
        }

    @cached_property
    def score(self) -> np.ndarray:
        total = self.base_sim + 0.0
        for name in BONUSES:
            total += self.bonuses[name]
        return rounded(total, 4)


#: Rows and columns of the pairs to return, and further values of each.
Picked = tuple[np.ndarray, np.ndarray | None, dict[str, np.ndarray]]


def best(n: int, score: str = "score", parts: bool = False) -> Callable[[Block], Picked]:
    """The ``n`` best affordable areas of every profile, ties to the smaller code, with ``rank`` from 1.

    With ``parts``, the rounded score parts come along.
    """

    def pick(block: Block) -> Picked:
        scores = getattr(block, score)
        left = np.where(block.affordable, scores, -np.inf)
        every = np.arange(len(left))
        rows, columns, ranks = [], [], []
        for rank in range(1, min(n, left.shape[1]) + 1):
            top = left.argmax(axis=1)
            some = left[every, top] != -np.inf
            rows.append(every[some])
            columns.append(top[some])
            ranks.append(np.full(some.sum(), rank, dtype=np.int32))
            left[every, top] = -np.inf
        r, c = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (rows, columns))
        values = {"score": scores[r, c], "rank": np.concatenate([np.zeros(0, dtype=np.int32), *ranks])}
        if parts:
            values |= {"base_sim": rounded(block.base_sim[r, c], 4), "cluster_bonus": np.zeros(len(r))}
            values |= {k: rounded(v[r, c], 3) for k, v in block.bonuses.items()}
        return r, c, values

    return pick


def _listed_features(block: Block) -> tuple[Picked, list[str], np.ndarray, np.ndarray]:
    """The best areas, the scored features by name, and each area's values of them and the profile's weights."""
    rows, columns, _ = best(spec.TOP_N)(block)
    names = sorted(block.features)
    x = dict(zip(block.features, block.areas.x))
    value = np.stack([rounded(x[f], 4)[columns] for f in names], axis=1)
    weight = np.stack([_numbers(block.profiles[f"{block.weights}{f}"])[rows] for f in names], axis=1)
    return (rows, columns, {}), names, value, weight


def _order(contribution: np.ndarray) -> np.ndarray:
    """Places from 0 of each row's features, smallest first, ties in the order given."""
    return contribution.argsort(axis=1, kind="stable").argsort(axis=1)


def contributions(block: Block) -> Picked:
    """Every scored feature of the listed areas, with ``position`` by contribution, largest first, ties by name."""
    (rows, columns, _), names, value, weight = _listed_features(block)
    raw = np.stack([block.areas.raw[f][columns] for f in names], axis=1).ravel()
    return np.repeat(rows, len(names)), np.repeat(columns, len(names)), {
        "feature": pa.array(names).take(pa.array(np.tile(np.arange(len(names)), len(rows)))),
        "position": (_order(-value * weight) + 1).ravel().astype(np.int32),
        "value": value.ravel(),
        "weight": weight.ravel(),
        "contribution": (value * weight).ravel(),
        "raw_value": pa.array(raw, mask=np.isnan(raw)),
    }


def pros_cons(block: Block) -> Picked:
    """Strengths (top three contributions with a high value) and weaknesses (bottom three with a low value)
    of the listed areas; cut to three first, then filtered."""
    (rows, columns, _), names, value, weight = _listed_features(block)
    contribution = value * weight
    pro = (_order(-contribution) < PROS_CONS_CUT) & (value >= PRO_MIN_VALUE)
    con = (_order(contribution) < PROS_CONS_CUT) & (value <= CON_MAX_VALUE)
    pair, feature = (np.concatenate(x) for x in zip(pro.nonzero(), con.nonzero()))
    kind = np.repeat([0, 1], [pro.sum(), con.sum()])
    return rows[pair], columns[pair], {
        "kind": pa.array(["pro", "con"]).take(pa.array(kind)),
        "feature": pa.array(names).take(pa.array(feature)),
        "value": value[pair, feature],
        "contribution": contribution[pair, feature],
    }


def diversity(block: Block) -> Picked:
    """Per profile with a list, its length ``n`` and the mean cosine distance of its pairs of areas, over unweighted,
    uninverted features; 0 for a single area."""
    rows, columns, values = best(spec.TOP_N)(block)
    vectors = np.stack([np.nan_to_num(block.areas.raw[f], nan=0.5) for f in spec.COMPARISON_FEATURES], axis=1)
    length = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    units = np.divide(vectors, length, out=np.zeros_like(vectors), where=length != 0)
    # Unlisted places hold zeros, so the squared sum of a list's units has its cosines and nothing else.
    lists = np.zeros((block.profiles.num_rows, spec.TOP_N, units.shape[1]))
    lists[rows, values["rank"] - 1] = units[columns]
    n = np.bincount(rows, minlength=len(lists))
    cosines = ((lists.sum(axis=1) ** 2).sum(axis=1) - (lists**2).sum(axis=(1, 2))) / 2
    pairs = n * (n - 1) / 2
    mean = np.divide(pairs - cosines, pairs, out=np.zeros(len(n)), where=pairs > 0)
    some = n.nonzero()[0]
    return some, None, {"n": n[some].astype(np.int32), "diversity": rounded(mean[some], 4)}


def affordable(values: Callable[[Block], dict[str, np.ndarray]]) -> Callable[[Block], Picked]:
    """Every affordable area of every profile with ``values``."""

    def pick(block: Block) -> Picked:
        rows, columns = block.affordable.nonzero()
        return rows, columns, {k: v[rows, columns] for k, v in values(block).items()}

    return pick


def every_area(block: Block) -> Picked:
    """Every area for every profile, with its ``score``, null where it isn't affordable."""
    rows, columns = np.indices(block.affordable.shape).reshape(2, -1)
    return rows, columns, {"score": pa.array(block.score.ravel(), mask=~block.affordable.ravel())}


def competition_ranks(block: Block) -> dict[str, np.ndarray]:
    """``score`` and ``rank``: one more than the number of the profile's affordable areas with a higher score."""
    lowered = np.where(block.affordable, -block.score, np.inf)
    order = lowered.argsort(axis=1)
    ordered = np.take_along_axis(lowered, order, axis=1)
    first = np.ones(ordered.shape, dtype=bool)
    first[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    places = np.maximum.accumulate(np.where(first, np.arange(1, ordered.shape[1] + 1), 0), axis=1)
    ranks = np.empty(ordered.shape, dtype=np.int32)
    np.put_along_axis(ranks, order, places.astype(np.int32), axis=1)
    return {"score": block.score, "rank": ranks}


def places(target: str, score: str = "score", n: int = spec.TOP_N) -> Callable[[Block], Picked]:
    """The ``rank`` of the area named in column ``target`` among the ``n`` best of each row's affordable areas.

    It is null if the area isn't listed; rows whose area isn't in the catalogue are left out.
    """

    def pick(block: Block) -> Picked:
        of = pc.index_in(block.profiles[target], value_set=block.areas.codes)
        rows, at = np.asarray(of.is_valid()).nonzero()[0], np.asarray(of.drop_null())
        scores, open_to = getattr(block, score)[rows], block.affordable[rows]
        every = np.arange(len(rows))
        own = scores[every, at][:, None]
        ahead = open_to & ((scores > own) | ((scores == own) & (np.arange(scores.shape[1]) < at[:, None])))
        ranks = ahead.sum(axis=1) + 1
        return rows, None, {"rank": pa.array(ranks.astype(np.int32), mask=~open_to[every, at] | (ranks > n))}

    return pick


def asked_area(column: str) -> Callable[[Block], Picked]:
    """``score`` and competition ``rank`` of the area named in ``column``, for rows that can afford it."""

    def pick(block: Block) -> Picked:
        of = pc.index_in(block.profiles[column], value_set=block.areas.codes)
        rows, at = np.asarray(of.is_valid()).nonzero()[0], np.asarray(of.drop_null())
        rows, at = (x[block.affordable[rows, at]] for x in (rows, at))
        own = block.score[rows, at]
        higher = block.affordable[rows] & (block.score[rows] > own[:, None])
        return rows, None, {"score": own, "rank": (higher.sum(axis=1) + 1).astype(np.int32)}

    return pick


def quantiles(shares: dict[str, float]) -> Callable[[Block], Picked]:
    """Per profile with an affordable area, their number ``n`` and linearly interpolated quantiles of their scores."""

    def pick(block: Block) -> Picked:
        ordered = np.sort(np.where(block.affordable, block.score, np.inf), axis=1)
        n = block.affordable.sum(axis=1)
        rows = n.nonzero()[0]
        values = {"n": n[rows].astype(np.int64)}
        for name, share in shares.items():
            at = (n[rows] - 1) * share
            low, high = np.floor(at).astype(int), np.ceil(at).astype(int)
            a, b = ordered[rows, low], ordered[rows, high]
            values[name] = np.where(a == b, a, (high - at) * a + (at - low) * b)
        return rows, None, values

    return pick


def scored_blocks(
    profiles: DataFrame,
    catalogue: DataFrame,
    pick: Callable[[Block], Picked],
    returned: str,
    keep: Sequence[str] = ("profile_id",),
    features: Sequence[str] = spec.SCORING_FEATURES,
    weights: str = "w_",
    by: str | None = None,
) -> DataFrame:
    """What ``pick`` takes of every block, as rows with the profiles' columns ``keep``, ``area_code`` and ``returned``.

    ``profiles`` need their scoring terms (``profiles.with_scoring_terms``) and
    ``catalogue`` comes from ``scoring.scoring_catalogue``.  ``by`` names a text
    column that tells several catalogues apart; each is scored by itself.
    """
    needed = [*keep, "tier", "languages", *FLAGS, *[f"{p}{f}" for f in features for p in (weights, "u_")]]
    asked = spread(profiles.select(*dict.fromkeys(needed)))
    table = catalogue.drop("name").toArrow()
    groups = {None: Areas(table, features)} if by is None else {g: Areas(table.filter(pc.equal(table[by], g)), features) for g in sorted(table[by].unique().to_pylist())}
    names = [x.split()[0] for x in returned.split(", ")]
    schema = StructType([asked.schema[k] for k in keep])
    for field in StructType.fromDDL(returned).fields:
        schema = schema.add(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, areas in groups.items():
                step = max(1, BLOCK_PAIRS // max(1, len(areas.codes)))
                for start in range(0, batch.num_rows, step):
                    part = batch.slice(start, step)
                    rows, columns, values = pick(Block(part, areas, features, weights))
                    if columns is not None:
                        values["area_code"] = areas.codes.take(pa.array(columns))
                    if by is not None:
                        values[by] = pa.repeat(pa.scalar(group, pa.string()), len(rows))
                    at = pa.array(rows)
                    yield pa.RecordBatch.from_arrays([*[part[k].take(at) for k in keep], *[pa.array(values[k]) for k in names]], names=[*keep, *names])

    return asked.mapInArrow(score, schema)
