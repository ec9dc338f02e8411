"""Pack documents into training sequences using first-fit decreasing bin packing within independent random groups."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import document_id, null_to_empty
from starmart.llm.tokenization import JsonTokenizer

GROUP_BYTES = 16 << 20
# Per-document overhead added to the text size, which bounds the number of documents per group.
_DOCUMENT_BYTES = 256
_ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "group")
    ]
    + [("ids", pa.binary())]
)


class TournamentTree:
    """A tree whose leaves are equal-capacity bins. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin that fits it, in O(log n) time. Returns the bin index and offset."""
        remaining, node = self._room, 1
        if remaining[node] < size:
            raise ValueError(f"No bin has room for {size} tokens.")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        position = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return position


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in pieces.column_names if name != "length"),
    ]
    pieces, bins = pieces.sort_by(sort_keys), TournamentTree(len(pieces), capacity)
    bin_indices, offsets = np.array(
        [bins.put(length) for length in pieces["length"].to_pylist()]
    ).T
    sequence_ids = pieces["group"].to_numpy() << 32 | bin_indices
    return (
        pieces.drop_columns("group")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )


class SequencePacker:
    """Tokenizes documents, splits them into pieces and packs those into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only that id.
    Only documents longer than a sequence are split, at multiples of the capacity, and no tokens are dropped. Every
    row is packed, including duplicates and rows with a null id; empty input returns no rows. Pieces of equal length
    are placed in ``doc_id`` order. Token ids are stored as little-endian uint32 values in a binary column.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. It only needs to exist on the driver.
        group_bytes: Approximate bytes of text per group. Larger groups need less padding but more memory.
        seed: Hash seed for assigning pieces to groups.
    """

    def __init__(
        self,
        tokenizer_path: str,
        capacity: int = 2048,
        end_id: int = 1,
        group_bytes: int = GROUP_BYTES,
        seed: int = 0,
    ):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._capacity = capacity
        self._end_id = end_id
        self._group_bytes = group_bytes
        self._seed = seed

    def cut(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, a random ``group``, ``ids``."""
        total_bytes = docs.agg(
            F.sum(F.octet_length(null_to_empty("text")) + _DOCUMENT_BYTES)
        ).first()[0]
        num_groups = math.ceil((total_bytes or 1) / self._group_bytes)
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(self._definition)
        capacity = self._capacity
        eos_bytes = self._end_id.to_bytes(_ID_BYTES, "little")
        seed = self._seed

        def split_document(
            doc_id: int | None, ids: bytes, occurrences: Counter
        ) -> Iterator[Sequence]:
            num_tokens = len(ids) // _ID_BYTES
            doc_hash = xxhash.xxh3_64_intdigest(f"{doc_id} ".encode() + ids, seed)
            # Salt with the occurrence count to spread duplicate rows across groups. This is stable under task retries.
            occurrences[doc_hash] += 1
            for start in range(0, num_tokens, capacity):
                group = (
                    xxhash.xxh3_64_intdigest(
                        f"{occurrences[doc_hash]} {start}".encode(), doc_hash
                    )
                    % num_groups
                )
                piece = ids[_ID_BYTES * start : _ID_BYTES * (start + capacity)]
                yield doc_id, start, len(piece) // _ID_BYTES, num_tokens, group, piece

        def tokenize_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizer, occurrences = None, Counter()
            for batch in batches:
                tokenizer, doc_ids = tokenizer or JsonTokenizer(
                    tokenizer_json.value
                ), iter(batch["doc_id"].to_pylist())
                for encoded in tokenizer.encode(batch["text"]):
                    documents = (
                        ids.values.to_numpy().astype("<u4").tobytes() + eos_bytes
                        for ids in encoded
                    )
                    pieces = [
                        piece
                        for ids in documents
                        for piece in split_document(next(doc_ids), ids, occurrences)
                    ]
                    yield pa.record_batch(list(zip(*pieces)), _PIECE_SCHEMA)

        schema = "doc_id long, start long, length long, doc_tokens long, group long, ids binary"
        return docs.select(
            document_id(), F.make_valid_utf8(null_to_empty("text")).alias("text")
        ).mapInArrow(tokenize_and_split, schema)

    def place(self, pieces: DataFrame) -> DataFrame:
        """Pack the pieces contiguously, replacing each ``group`` with a ``sequence_id`` and an ``offset`` within it.

        This is the only shuffle. All other columns are shuffled too, so drop ``ids`` if only the plan is needed.
        """
        capacity = self._capacity
        schema = (
            pieces.drop("group").schema.add("sequence_id", "long").add("offset", "long")
        )
        return pieces.groupBy("group").applyInArrow(
            lambda group: _pack_group(group, capacity), schema
        )

    def sequences(self, packed_pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Concatenate packed pieces into one row per ``sequence_id``, with ``n_tokens``, piece ``offsets`` and ``ids``.

        The ids are padded to the capacity, unless the token count is a power of two.
        """
        pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
        grouped = packed_pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), pieces
        )
        ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        )
        padded_ids = F.rpad(
            ids, _ID_BYTES * self._capacity, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
        )
        output_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
        return grouped.select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            output_ids.alias("ids"),
        )
