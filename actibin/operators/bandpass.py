"""Causal Butterworth band-pass of signal columns, per recording, in row order.

The filter is recursive: an output depends on every earlier sample of its
recording, through a small state (two numbers per filter section and column).
That state is linear in what came before, so a recording of any length is
filtered in parallel, without cutting or copying any of it:

1. Rows are hash-partitioned once by (recording, position block) and sorted by
   position.  Blocks are ``block_size`` positions wide, so no task must take a
   whole recording.
2. :func:`block_ends` runs over each stretch of rows from a zero state and
   keeps one small row: its sample count, the state it ends in and the first
   missing or non-finite position of each column.
3. These small rows are chained per recording, in order, which gives the true
   state at the start of each block.
4. The same partitioned rows are filtered from those states.

Tasks read their sorted rows batch by batch: memory does not grow with a
recording, and many short recordings share one Python call.

From a column's first null, NaN or infinite value on, that column's output is
null for the rest of the recording, as the value would poison the recursion.
Settings may be one band for all recordings or a table with one per recording.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..shipping import ship_package
from .epochs import floor_div
from .filter_design import design, run_filter

BLOCK_SIZE = 1 << 18
NEVER = np.iinfo(np.int64).max  # position of a missing value that does not occur

# States (doubles) and missing positions (longs) travel as the bytes of their
# arrays: Spark sends array columns of many rows to Python far more slowly.
BAND = T.StructType([T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType()),
                     T.StructField("rate", T.DoubleType()), T.StructField("order", T.IntegerType())])
END_FIELDS = [T.StructField("_first", T.LongType()), T.StructField("_count", T.LongType()),
              T.StructField("_band", BAND), T.StructField("_state", T.BinaryType()),
              T.StructField("_missing", T.BinaryType())]
END_COLUMNS = [f.name for f in END_FIELDS]


def _changes(batch: pa.RecordBatch, before: pa.RecordBatch | None, names: Sequence[str]) -> np.ndarray:
    """Whether each row differs from the row before it in any of ``names``;
    ``before`` is the last row of the batch before, None at the very start."""
    changed = np.zeros(batch.num_rows, dtype=bool)
    for name in names:
        column = batch.column(name)
        lead = column.slice(0, 1) if before is None else before.column(name)
        shifted = pa.concat_arrays([lead, column.slice(0, len(column) - 1)])
        changed |= pc.not_equal(column, shifted).to_numpy(zero_copy_only=False)
    if before is None:
        changed[0] = True
    return changed


def _stretches(batches: Iterator[pa.RecordBatch], block: Sequence[str], position: str, cols: Sequence[str]):
    """Per batch of sorted rows: its distinct samples, where blocks' stretches
    start in them, whether the first continues the batch before, the positions,
    the values (missing ones as 0) and each stretch's first missing positions."""
    before = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        new_block = _changes(batch, before, block)
        distinct = np.flatnonzero(new_block | _changes(batch, before, [position]))
        before = batch.slice(batch.num_rows - 1, 1)
        if len(distinct) == 0:
            continue
        rows = batch.take(pa.array(distinct))
        new_block = new_block[distinct]
        continues = not new_block[0]
        new_block[0] = True
        starts = np.flatnonzero(new_block)
        pos = rows.column(position).to_numpy().astype(np.int64)
        x = np.column_stack([rows.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype(float)
        bad = ~np.isfinite(x)
        missing = np.minimum.reduceat(np.where(bad, pos[:, None], NEVER), starts, axis=0)
        yield rows, starts, continues, pos, np.where(bad, 0.0, x), missing


def _run_bands(bands: list[tuple], x: np.ndarray, starts: np.ndarray, states: list) -> tuple[np.ndarray, list]:
    """:func:`run_filter` where each signal has its own band; a state of None is zero."""
    y, ends = np.empty_like(x), [None] * len(starts)
    lengths = np.diff(np.append(starts, len(x)))
    for band in set(bands):
        d = design(*band)
        mine = [i for i, b in enumerate(bands) if b == band]
        rows = np.repeat(np.array([b == band for b in bands]), lengths)
        zero = np.zeros((x.shape[1], d.state_size))
        entry = np.array([zero if states[i] is None else states[i] for i in mine])
        y[rows], out = run_filter(d, x[rows], np.cumsum(lengths[mine]) - lengths[mine], entry)
        for i, end in zip(mine, out):
            ends[i] = end
    return y, ends


def _by_block(df: DataFrame, cols: list[str], keys: list[str], position: str, carry: list[str],
              block_size: int) -> DataFrame:
    """The rows to filter, partitioned by recording and block (``_blk``)."""
    base = df.select(*keys, position, *[F.col(c).cast("double").alias(c) for c in cols], *carry)
    base = base.withColumn("_blk", floor_div(F.col(position), F.lit(block_size)))
    # Said here for both uses of the rows, so that the joins below infer no
    # further filters and both uses share one shuffle.
    for c in [*keys, position, "_blk"]:
        base = base.where(F.col(c).isNotNull())
    return base.repartition(*keys, "_blk")


def _with_start(rows: DataFrame, blocks: DataFrame, block: list[str], position: str, columns: list[str]) -> DataFrame:
    """``rows`` of the listed blocks, sorted, with ``columns`` of ``blocks`` as the
    struct ``_start`` on each block's first row (position ``_first``) only."""
    return rows.join(blocks.select(*block, "_first", *columns), block).select(
        *rows.columns, F.when(F.col(position) == F.col("_first"), F.struct(*columns)).alias("_start")
    ).sortWithinPartitions(*block, position)


def _ends(rows: DataFrame, cols: list[str], keys: list[str], position: str, band: tuple,
          settings: DataFrame | None) -> DataFrame:
    """:func:`block_ends` over partitioned rows."""
    block = [*keys, "_blk"]
    if settings is None:
        rows = rows.sortWithinPartitions(*block, position)
    else:
        # Settings meet the one row per block first: no join of samples on the recording alone.
        bands = settings.select(*keys, F.struct(
            F.col("low_cutoff").cast("double").alias("low"), F.col("high_cutoff").cast("double").alias("high"),
            F.col("sample_rate").cast("double").alias("rate"), F.col("order").cast("int").alias("order")).alias("_band"))
        firsts = rows.groupBy(*block).agg(F.min(position).alias("_first"))
        rows = _with_start(rows, firsts.join(bands, keys), block, position, ["_band"])
    schema = T.StructType([rows.schema[c] for c in block] + END_FIELDS)
    own_bands = settings is not None

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = band
        for part, starts, continues, pos, x, missing in _stretches(batches, block, position, cols):
            bands = [band] * len(starts)
            if own_bands:
                begun = part.column("_start").take(pa.array(starts)).to_pylist()
                bands = [last if i == 0 and continues else tuple(s["_band"].values()) for i, s in enumerate(begun)]
            last = bands[-1]
            _, states = _run_bands(bands, x, starts, [None] * len(starts))
            ids = part.select(block).take(pa.array(starts))
            names = BAND.fieldNames()
            yield pa.RecordBatch.from_arrays([
                *ids.columns, pa.array(pos[starts]), pa.array(np.diff(np.append(starts, len(x)))),
                pa.array([dict(zip(names, b)) for b in bands],
                         pa.struct([("low", pa.float64()), ("high", pa.float64()), ("rate", pa.float64()), ("order", pa.int32())])),
                pa.array([s.tobytes() for s in states], pa.binary()),
                pa.array([m.tobytes() for m in missing], pa.binary()),
            ], names=schema.fieldNames())

    return rows.mapInArrow(ends, schema)


def block_starts(ends: DataFrame, keys: list[str]) -> DataFrame:
    """Chain the stretches of each recording: per block, its first position, its
    band, the state it starts in (null: zero) and each column's first missing
    position before it."""
    schema = T.StructType([ends.schema[c] for c in [*keys, "_blk", "_first", "_band", "_state", "_missing"]])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, state, missing = None, None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            new_recording = _changes(batch, before, keys)
            new_block = new_recording | _changes(batch, before, ["_blk"])
            before = batch.slice(batch.num_rows - 1, 1)
            states, gaps = [], []
            columns = [batch.column(c).to_pylist() for c in ("_count", "_band", "_state", "_missing")]
            for i, (count, band, end, gap) in enumerate(zip(*columns)):
                if new_recording[i]:
                    state, missing = None, None
                if new_block[i]:
                    states.append(None if state is None else state.tobytes())
                    gaps.append(None if missing is None else missing.tobytes())
                gap = np.frombuffer(gap, np.int64)
                end = np.frombuffer(end).reshape(len(gap), -1)
                state = end if state is None else design(*band.values()).carry(state, count) + end
                missing = gap if missing is None else np.minimum(missing, gap)
            firsts = batch.select([*keys, "_blk", "_first", "_band"]).take(pa.array(np.flatnonzero(new_block)))
            yield pa.RecordBatch.from_arrays(
                [*firsts.columns, pa.array(states, pa.binary()), pa.array(gaps, pa.binary())],
                names=schema.fieldNames())

    return ends.repartition(*keys).sortWithinPartitions(*keys, "_blk", "_first").mapInArrow(chain, schema)


def block_ends(df: DataFrame, columns: Sequence[str], *, low: float = 0.5, high: float = 20.0,
               sample_rate: float = 100.0, order: int = 4, keys: Sequence[str] = ("recording_id",),
               position: str = "sample_idx", block_size: int = BLOCK_SIZE) -> DataFrame:
    """What later blocks need to know of each block of ``df``: one or a few rows
    per block with the keys, ``_blk`` and :data:`END_COLUMNS`.  Kept in a store,
    they let :func:`bandpass` continue a recording without its earlier rows."""
    ship_package(df.sparkSession)
    keys, cols = list(keys), list(columns)
    band = (float(low), float(high), float(sample_rate), int(order))
    design(*band)
    return _ends(_by_block(df, cols, keys, position, [], block_size), cols, keys, position, band, None)


def bandpass(
    df: DataFrame,
    columns: Sequence[str],
    *,
    low: float = 0.5,
    high: float = 20.0,
    sample_rate: float = 100.0,
    order: int = 4,
    keys: Sequence[str] = ("recording_id",),
    position: str = "sample_idx",
    carry: Sequence[str] = (),
    outputs: Sequence[str] | None = None,
    settings: DataFrame | None = None,
    ends: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Band-pass ``columns`` of each recording in ``position`` order.

    ``df`` holds the key columns, a whole-number ``position`` that orders a
    recording's samples (rows repeating a position are copies and count
    once), the signal columns and any ``carry`` columns to pass through.
    One band (``low``, ``high``, ``sample_rate``, ``order``) applies to every
    recording unless ``settings`` gives ``keys`` plus ``low_cutoff``,
    ``high_cutoff``, ``sample_rate`` and ``order`` per recording; recordings
    missing from it are dropped.  ``ends`` may give the :func:`block_ends` of
    all blocks up to and including those of ``df``, which then needs to hold
    only the (whole) blocks to filter.

    Returns one row per distinct (keys, position): the keys, position, carry
    columns and the filtered columns, named ``outputs`` (default: the input
    names).  Outputs are null from a column's first missing or non-finite
    value on.
    """
    keys, cols = list(keys), list(columns)
    outs = list(outputs) if outputs is not None else cols
    carry = [c for c in carry if c not in keys and c != position]
    ship_package(df.sparkSession)
    band = (float(low), float(high), float(sample_rate), int(order))
    if settings is None:
        design(*band)
    block = [*keys, "_blk"]
    rows = _by_block(df, cols, keys, position, carry, block_size)
    if ends is None:
        ends = _ends(rows, cols, keys, position, band, settings)
    started = _with_start(rows, block_starts(ends, keys), block, position, ["_band", "_state", "_missing"])
    passed = [*keys, position, *carry]
    schema = T.StructType([df.schema[c] for c in passed] + [T.StructField(o, T.DoubleType()) for o in outs])

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part, starts, continues, pos, x, missing in _stretches(batches, block, position, cols):
            entry = []
            for i, s in enumerate(part.column("_start").take(pa.array(starts)).to_pylist()):
                if i == 0 and continues:
                    entry.append(last)
                    continue
                if s["_state"] is None:
                    state, gaps = None, np.full(len(cols), NEVER)
                else:
                    state = np.frombuffer(s["_state"]).reshape(len(cols), -1)
                    gaps = np.frombuffer(s["_missing"], np.int64)
                entry.append((tuple(s["_band"].values()), state, gaps))
            y, states = _run_bands([e[0] for e in entry], x, starts, [e[1] for e in entry])
            missing = np.minimum(missing, np.array([e[2] for e in entry]))
            last = (entry[-1][0], states[-1], missing[-1])
            lost = pos[:, None] >= np.repeat(missing, np.diff(np.append(starts, len(x))), axis=0)
            yield pa.RecordBatch.from_arrays(
                [*part.select(passed).columns, *[pa.array(y[:, j], mask=lost[:, j]) for j in range(len(cols))]],
                names=schema.fieldNames())

    return started.mapInArrow(filtered, schema)
