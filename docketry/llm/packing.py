"""Sequence packing with multiple context sizes and balanced steps (Yao et al. 2025, "Hierarchical Balance Packing").

To spare short documents the cost of a long context, documents are routed to tiers by length. Each tier is packed, and
gaps in long windows are filled from shorter tiers. Each training step contains windows from a single tier with similar
attention costs, which avoids stragglers among the devices.

Each task tokenizes and packs its own partition in pools of a few million tokens, so the bulk of the data is never
shuffled. Only the final partial window of each pool is shuffled, to be repacked with the others. Steps are assigned
globally by sorting a few metadata columns per window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import identifier
from docketry.llm.batches import (
    lengths_to_offsets,
    broadcast_lazy,
    chunk_ranges,
    split_batches,
    small_batches,
    text_of,
)
from docketry.llm.encoders import load_tokenizer, make_cached_encoder
from docketry.llm.prefix_sums import with_prefix_sum
from docketry.llm.tier_packing import Piece, pack_pool
from docketry.llm.vocabularies import read_vocabulary
from docketry.sources.folder import Folder

ID_TYPE = np.dtype("<u4")

_WINDOW_SCHEMA = """window_key bigint, window int, n_tokens int, attention_cost bigint, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_IDS_PER_BATCH = 2**19
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing documents into windows and scheduling them into training steps.

    ``tiers`` lists the context sizes in ascending order; each must divide the largest. In each step, each of the
    ``devices`` gets windows from one tier that add up to the largest context size. With ``close_gaps``, some short
    documents are split to fill windows completely; otherwise documents that fit in a window are never split and gaps
    are left as padding. A task buffers about ``pool_tokens`` tokens at a time; larger pools need fewer splits.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048)
    devices: int = 8
    end_id: int = 1
    close_gaps: bool = True
    pool_tokens: int = 2**22

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(f"Tiers must be positive and ascending, not {self.tiers}.")
        if any(self.tiers[-1] % window for window in self.tiers):
            raise ValueError(f"Every tier of {self.tiers} must divide the longest.")
        if self.devices < 1 or self.pool_tokens < 1 or not 0 <= self.end_id < 2**32:
            raise ValueError(
                "Packing needs a device, a pool of at least one id, and an end id of 32 bits."
            )


DEFAULT_PACKING = PackingSettings()


@dataclass(frozen=True)
class PackedCorpus:
    """Reader for the output of ``pack_documents``. ``token_ids`` is a binary column of ``ID_TYPE`` values."""

    folder: Folder

    def windows(self) -> DataFrame:
        """Return each window's key, size, ``n_tokens``, ``attention_cost``, unpadded ``token_ids`` and ``pieces``."""
        finished = (
            (self.folder / "pooled").read_table().where("finished").drop("finished")
        )
        return finished.unionByName((self.folder / "repacked").read_table())

    def schedule(self) -> DataFrame:
        """Return each ``window_key`` with its ``sequence_id``, ``step`` and ``device``, all zero-based and contiguous."""
        return (self.folder / "schedule").read_table()

    def sequences(self) -> DataFrame:
        """Return the ``windows`` joined with the ``schedule``."""
        return self.windows().join(self.schedule(), "window_key").drop("window_key")

    def pieces(self, **column_exprs: str) -> DataFrame:
        """Return one row per piece with its position in its document, its sequence and the schedule.

        Keyword arguments define extra columns as SQL expressions over the piece's ``token_ids``. They are evaluated
        before the join with the schedule to avoid shuffling token ids.
        """
        derived = _explode_pieces(self.windows()).selectExpr(
            "* EXCEPT (token_ids)",
            *(f"{expr} AS {identifier(name)}" for name, expr in column_exprs.items()),
        )
        return derived.join(self.schedule(), "window_key").select(
            "doc_id",
            "start",
            "length",
            *column_exprs,
            "doc_tokens",
            "sequence_id",
            "offset",
            "window",
            "step",
            "device",
        )


def pack_documents(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str | Path = "byte_bpe_50k.json",
    settings: PackingSettings = DEFAULT_PACKING,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PackedCorpus:
    """Tokenize each document, append the EOS token, and write the packed windows and their schedule to a new folder.

    Every token belongs to exactly one piece. A null or empty text yields only the EOS token, and long texts are split
    across windows without truncation. Every row counts as a document, including duplicates and rows with a null id.
    Pieces of equal length are packed in reverse row order, and windows of equal cost are scheduled by key. Empty input
    produces no windows, and other columns are ignored. Documents are packed with others from the same partition, so
    repartition first to mix them more widely.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_vocabulary(tokenizer_file)
    get_encoder = broadcast_lazy(
        spark, lambda: make_cached_encoder(load_tokenizer(tokenizer_definition))
    )

    def pack(
        items: Iterable[pa.RecordBatch], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        return _packed(
            items,
            settings,
            first_key=(2 * TaskContext.get().partitionId() + pass_index) << 32,
        )

    def encode_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        return pack(
            (
                _build_packing_items(batch, encode(batch["text"]), settings.end_id)
                for batch in split_batches(batches, "text")
            ),
            0,
        )

    schema = f"{_WINDOW_SCHEMA}, finished boolean"
    texts = docs.selectExpr(
        f"bigint({identifier(id_column)}) AS doc_id", f"{text_of(text_column)} AS text"
    )
    with small_batches(spark):
        (folder / "pooled").write_table(texts.mapInArrow(encode_and_pack, schema))
    remaining = _repool_partial_windows((folder / "pooled").read_table(), settings)
    (folder / "repacked").write_table(
        remaining.mapInArrow(lambda items: pack(items, 1), schema).drop("finished")
    )

    corpus = PackedCorpus(folder)
    with Folder.temporary(spark, "steps") as scratch:
        (folder / "schedule").write_table(
            balance_steps(corpus.windows(), settings, scratch)
        )
    folder.write_json("packing.json", asdict(settings))
    return corpus


def balance_steps(
    windows: DataFrame, settings: PackingSettings, scratch: Folder
) -> DataFrame:
    """Assign each ``window_key`` a ``sequence_id``, a ``step`` and a ``device``.

    Within a tier, windows are sorted by attention cost (the sum of squared piece lengths) and grouped into steps; only
    the tier's last step can be incomplete. Within a step, windows are assigned to devices in snake order. Steps are
    then permuted with a golden-ratio stride, so that any stretch of training covers all tiers and costs.
    """
    costs = windows.selectExpr("window_key", "window", "attention_cost", "1L AS one")
    counts = dict(costs.groupBy("window").count().collect())
    tier_counts = [counts.get(window, 0) for window in settings.tiers]
    batch_sizes = [
        settings.devices * settings.tiers[-1] // window for window in settings.tiers
    ]
    step_offsets = lengths_to_offsets(
        [
            -(-count // size)
            for count, size in zip(tier_counts, batch_sizes, strict=True)
        ]
    ).tolist()
    num_steps = max(step_offsets[-1], 1)
    stride = next(
        n
        for n in range(int(num_steps * _INVERSE_GOLDEN_RATIO), num_steps + 1)
        if math.gcd(n, num_steps) == 1
    )

    def case_by_tier(values: Iterable[int]) -> str:
        return f"CASE window {' '.join(f'WHEN {tier} THEN {value}L' for tier, value in zip(settings.tiers, values))} END"

    ranked = with_prefix_sum(
        costs, "one", ["attention_cost", "window_key"], scratch, within=["window"]
    )
    snake_index = f"before % {case_by_tier(batch_sizes)} % {2 * settings.devices}"
    sorted_step = f"CAST({case_by_tier(step_offsets)} + before div {case_by_tier(batch_sizes)} AS decimal(18))"
    return ranked.selectExpr(
        "window_key",
        f"{case_by_tier(lengths_to_offsets(tier_counts))} + before AS sequence_id",
        f"bigint({sorted_step} * {stride} % {num_steps}) AS step",
        f"int(least({snake_index}, {2 * settings.devices - 1} - {snake_index})) AS device",
    )


def _explode_pieces(windows: DataFrame) -> DataFrame:
    """Explode windows into one row per piece, each with its slice of ``token_ids``."""
    slice_sql = f"substring(token_ids, int({ID_TYPE.itemsize} * offset) + 1, int({ID_TYPE.itemsize} * length))"
    exploded = windows.selectExpr("window_key", "window", "token_ids", "inline(pieces)")
    return exploded.withColumn("token_ids", F.expr(slice_sql))


def _repool_partial_windows(pooled: DataFrame, settings: PackingSettings) -> DataFrame:
    """Repartition the pieces of all partial windows into new pools for a second packing pass."""
    partial_windows = pooled.where("NOT finished")
    total_tokens = partial_windows.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
    pieces = _explode_pieces(partial_windows).repartition(
        total_tokens // settings.pool_tokens + 1, "window_key"
    )
    return pieces.sortWithinPartitions("window_key", "offset").select(
        "doc_id", "start", "doc_tokens", "token_ids"
    )


def _build_packing_items(
    batch: pa.RecordBatch, encoded: pa.ListArray, end_id: int
) -> pa.RecordBatch:
    """Build one packing item per document, appending the EOS token to its token ids."""
    offsets = encoded.offsets.to_numpy()
    lengths = np.diff(offsets).astype(np.int64) + 1
    ids = _ids_to_binary(
        np.insert(encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id),
        lengths,
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "start": 0 * lengths,
            "doc_tokens": lengths,
            "token_ids": ids,
        }
    )


def _ids_to_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths) * ID_TYPE.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )


def _item_lengths(items: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.binary_length(items["token_ids"]).to_numpy() // ID_TYPE.itemsize


def _iter_pools(
    items: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    """Group consecutive items into pools, regardless of batch boundaries, flushing on reaching ``pool_tokens``."""
    buffered, capacity = [], pool_tokens
    for batch in items:
        while len(batch):
            cumulative_tokens = np.cumsum(_item_lengths(batch))
            num_rows = min(
                int(np.searchsorted(cumulative_tokens, capacity)) + 1, len(batch)
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            capacity = capacity - cumulative_tokens[num_rows - 1]
            if capacity <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, capacity = [], pool_tokens
    if buffered:
        yield pa.Table.from_batches(buffered)


def _packed(
    items: Iterable[pa.RecordBatch], settings: PackingSettings, first_key: int
) -> Iterator[pa.RecordBatch]:
    """Pack one task's items into windows. The last window of each pool is marked ``finished`` only if it is full."""
    for pool in _iter_pools(items, settings.pool_tokens):
        windows = list(
            pack_pool(_item_lengths(pool).tolist(), settings.tiers, settings.close_gaps)
        )
        ids = [np.frombuffer(value.as_buffer(), ID_TYPE) for value in pool["token_ids"]]
        metadata = pool.drop_columns("token_ids").combine_chunks().to_batches()[0]
        for start, end in chunk_ranges(
            np.array([size for size, _ in windows]), _IDS_PER_BATCH
        ):
            indices = np.arange(start, end)
            columns = _assemble_windows(windows[start:end], metadata, ids)
            finished = (indices < len(windows) - 1) | (
                columns["n_tokens"] == columns["window"]
            )
            yield pa.record_batch(
                {"window_key": first_key + indices, **columns, "finished": finished}
            )
        first_key += len(windows)


def _assemble_windows(
    windows: list[tuple[int, list[Piece]]],
    metadata: pa.RecordBatch,
    ids: list[np.ndarray],
) -> dict:
    """Build the output columns for the planned windows, concatenating the token ids of their pieces."""
    all_pieces = [piece for _, pieces in windows for piece in pieces]
    piece_counts = [len(pieces) for _, pieces in windows]
    (lengths, item_indices, starts), piece_offsets = np.array(
        all_pieces, np.int64
    ).T, lengths_to_offsets(piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    piece_metadata = metadata.take(item_indices)
    n_tokens = np.diff(token_offsets[piece_offsets])
    fields = {
        "doc_id": piece_metadata["doc_id"],
        "start": piece_metadata["start"].to_numpy() + starts,
        "length": lengths,
        "doc_tokens": piece_metadata["doc_tokens"],
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[piece_offsets[:-1]], piece_counts),
    }
    packed_ids = np.concatenate(
        [
            ids[piece.item][piece.start : piece.start + piece.length]
            for piece in all_pieces
        ]
    )
    return {
        "window": np.array([size for size, _ in windows], np.int32),
        "n_tokens": n_tokens.astype(np.int32),
        "attention_cost": np.add.reduceat(lengths**2, piece_offsets[:-1]),
        "token_ids": _ids_to_binary(packed_ids, n_tokens).cast(pa.binary()),
        "pieces": pa.ListArray.from_arrays(
            piece_offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
        ),
    }
