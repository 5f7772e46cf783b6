"""Byte-level BPE encoding and decoding, using recursive DuckDB queries within each partition.

A regex pre-tokenizes each text into words. Words missing from the task's cache are expanded to one
row per byte and joined to the merge table. Each iteration merges the leftmost lowest-ranked pair
in every word, until no mergeable pairs remain. Decoding is an ordered aggregation of token bytes.
No shuffle is needed, and the ids match those of tiktoken without special tokens.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmetrics.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    run_offsets,
    segment_indices,
)
from tripmetrics.llm.frames import (
    BlockTask,
    Columns,
    with_computed_columns,
    text_column,
)
from tripmetrics.llm.words import to_python_strings

# The pre-tokenization pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# One merge per iteration makes the query quadratic in word length. Longer words fall back to a
# heap-based implementation that produces the same ids.
MAX_QUERIED_WORD_BYTES = 256

# Per-task memory limits: token rows per query and the size of the encoded-word cache.
ROWS_PER_QUERY = 250_000
CACHE_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 130

_ID_TYPE = np.dtype("<i4")

# A noncharacter code point, which no Unicode version will ever assign.
_UNASSIGNED = 0xFFFF

# Each row holds the token spanning bytes ``start`` to ``stop`` along with the previous token, so
# one join ranks all pairs and the selected row is enough to update the rest of its word. The rank
# and three byte offsets (ten bits per offset) are packed into a single sort key for ``min``.
_CONTRACT_PAIRS_SQL = """
WITH RECURSIVE steps(word, start, stop, token, start_before, token_before, done) AS (
    SELECT word, start, start + 1, token, start - 1, token_before, false FROM single_bytes
    UNION ALL (
        WITH lowest AS (
            SELECT word,
                   min((merged::BIGINT << 32) + (start << 20) + (start_before << 10) + stop) AS key
            FROM steps JOIN merges ON token_before = left_token AND token = right_token
            WHERE NOT done
            GROUP BY word
        ), winners AS (
            SELECT word, (key >> 32)::INT AS merged, (key >> 10 & 1023)::INT AS opening,
                   (key >> 20 & 1023)::INT AS joint, (key & 1023)::INT AS closing
            FROM lowest
        )
        SELECT word, start,
               CASE WHEN start = opening THEN closing ELSE stop END,
               CASE WHEN start = opening THEN merged ELSE token END,
               CASE WHEN start = closing THEN opening ELSE start_before END,
               CASE WHEN start = closing THEN merged ELSE token_before END,
               merged IS NULL
        FROM steps LEFT JOIN winners USING (word)
        WHERE NOT done AND start IS DISTINCT FROM joint
    )
)
SELECT word, token FROM steps WHERE done ORDER BY word, start
"""

_JOIN_TOKENS_SQL = """
SELECT sequence, count(*), unhex(string_agg(digits, '' ORDER BY place))
FROM placed_tokens JOIN spellings USING (token)
GROUP BY sequence
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_table(self) -> pa.Table:
        """Build a table of all token pairs that merge into another token."""
        merges = [
            (self.ranks[token[:split]], self.ranks[token[split:]], rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return pa.table(list(columns), ["left_token", "right_token", "merged"])


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and ``n_tokens`` columns.

    Null or empty text yields no tokens, and empty input yields empty output. Rows are encoded
    independently, so duplicates are preserved. Existing columns are kept unless they share a name
    with an output column. With ``verify``, the job fails if the ids do not decode to the text.
    """
    task = _make_codec_task(vocabulary, partial(_encode_block, verify=verify))
    return with_computed_columns(
        docs, task, "n_tokens long, token_ids array<int>", text=text_column()
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    ids = col("token_ids").cast("array<int>")
    return with_computed_columns(
        rows,
        _make_codec_task(vocabulary, _decode_block),
        "decoded binary",
        token_ids=ids,
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, so callers can verify that tokenization is lossless.

    Adds ``n_tokens``, ``decoded`` and ``packed_ids``. The ids are packed as little-endian unsigned
    32-bit integers, the format that training jobs memory-map.
    """
    schema = "n_tokens long, packed_ids binary, decoded binary"
    return with_computed_columns(
        docs,
        _make_codec_task(vocabulary, _round_trip_block),
        schema,
        text=text_column(),
    )


class _PreTokenizer:
    """Regex pre-tokenizer that classifies letters and digits by tiktoken's Unicode version.

    The ``regex`` package also recognises newer ones, so they are masked as unassigned for matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._is_newer = _newer_alphanumeric_mask()

    def words(self, text: str) -> list[str]:
        """Split the text into words, one per pattern match."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_newer = self._is_newer[code_points]
        if not is_newer.any():
            return self._pattern.findall(text)
        masked = (
            np.where(is_newer, _UNASSIGNED, code_points)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _newer_alphanumeric_mask() -> np.ndarray:
    """Return a mask of the alphanumeric code points added after Unicode 16.

    Relies on Arrow's character tables, which use Unicode 16 like tiktoken's.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    newer_chars = alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars)))
    mask = np.zeros(len(all_chars), bool)
    mask[list(map(ord, newer_chars.to_pylist()))] = True
    return mask


class _Codec:
    """Per-task BPE encoder and decoder, backed by DuckDB tables and a cache of encoded words."""

    def __init__(
        self,
        db: duckdb.DuckDBPyConnection,
        ranks: dict[bytes, int],
        merges: pa.Table,
        pre_tokenizer: _PreTokenizer,
    ):
        self._db = db
        self._ranks = ranks
        self._split = pre_tokenizer.words
        self._byte_tokens = np.array(
            [self._ranks[bytes([n])] for n in range(256)], np.int32
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        hex_tokens = [token.hex() for token in self._ranks]
        ids = pa.array(self._ranks.values(), pa.int32())
        db.from_arrow(pa.table({"token": ids, "digits": hex_tokens})).create(
            "spellings"
        )
        db.from_arrow(merges).create("merges")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words_per_text = [self._split(text) for text in texts]
        self._learn(
            [word for word in set().union(*words_per_text) if word not in self._known]
        )
        packed_ids = [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]
        counts = np.array([len(buffer) for buffer in packed_ids]) // _ID_TYPE.itemsize
        return to_list_array(np.frombuffer(b"".join(packed_ids), _ID_TYPE), counts)

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of token ids to bytes, or ``None`` if it is null or has invalid ids."""
        remaining = pc.list_value_length(ids).fill_null(0).to_numpy().copy()
        seq_ids, positions = (
            column.astype(np.int32) for column in segment_indices(remaining)
        )
        tokens = pa.table(
            {"sequence": seq_ids, "place": positions, "token": ids.flatten()}
        )
        seq_chunks: list[list[bytes]] = [[] for _ in remaining]
        for offset in range(0, len(tokens), ROWS_PER_QUERY):
            self._db.register("placed_tokens", tokens.slice(offset, ROWS_PER_QUERY))
            for seq_id, n_matched, chunk in self._db.execute(
                _JOIN_TOKENS_SQL
            ).fetchall():
                seq_chunks[seq_id].append(chunk)
                remaining[seq_id] -= n_matched
        valid_mask = (remaining == 0) & ids.is_valid().to_numpy(zero_copy_only=False)
        return [
            b"".join(chunks) if valid else None
            for chunks, valid in zip(seq_chunks, valid_mask)
        ]

    def _learn(self, words: list[str]) -> None:
        query_words = []
        for word in words:
            word_bytes = word.encode()
            self._known_bytes += _CACHE_ENTRY_BYTES + 3 * len(word_bytes)
            if word_bytes in self._ranks:
                self._known[word] = self._ranks[word_bytes].to_bytes(
                    _ID_TYPE.itemsize, "little"
                )
            elif 0 < len(word_bytes) <= MAX_QUERIED_WORD_BYTES:
                query_words.append(word_bytes)
            else:
                ids = _merge_pairs_with_heap(word_bytes, self._ranks)
                self._known[word] = np.array(ids, _ID_TYPE).tobytes()
        lengths = np.fromiter(map(len, query_words), np.int64)
        for start, stop in pairwise(run_offsets(np.cumsum(lengths) // ROWS_PER_QUERY)):
            self._contract(query_words[start:stop], lengths[start:stop])

    def _contract(self, words: list[bytes], lengths: np.ndarray) -> None:
        word_ids, starts = (
            column.astype(np.int32) for column in segment_indices(lengths)
        )
        ids = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        prev_ids = pa.array(np.roll(ids, 1), mask=starts == 0)
        rows = pa.table(
            {"word": word_ids, "start": starts, "token": ids, "token_before": prev_ids}
        )
        self._db.register("single_bytes", rows)
        result = self._db.execute(_CONTRACT_PAIRS_SQL).fetchnumpy()
        packed_ids = result["token"].astype(_ID_TYPE).tobytes()
        offsets = (
            counts_to_offsets(np.bincount(result["word"])) * _ID_TYPE.itemsize
        ).tolist()
        for word_bytes, (start, stop) in zip(words, pairwise(offsets)):
            self._known[word_bytes.decode()] = packed_ids[start:stop]


def _make_codec_task(
    vocabulary: Vocabulary, step: Callable[[_Codec, pa.RecordBatch], Columns]
) -> BlockTask:
    merges = vocabulary.merge_table()
    pre_tokenizer = _PreTokenizer(vocabulary.pattern)

    def process_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as db:
            codec = _Codec(db, vocabulary.ranks, merges, pre_tokenizer)
            yield from (step(codec, block) for block in blocks)

    return process_partition


def _encode_block(codec: _Codec, block: pa.RecordBatch, verify: bool) -> Columns:
    texts = to_python_strings(block["text"])
    ids = codec.encode(texts)
    if verify and codec.decode(ids) != [text.encode() for text in texts]:
        raise ValueError(
            "the ids do not decode to the text: the split pattern skips characters"
        )
    return {"n_tokens": pc.list_value_length(ids), "token_ids": ids}


def _decode_block(codec: _Codec, block: pa.RecordBatch) -> Columns:
    return {"decoded": codec.decode(block["token_ids"])}


def _round_trip_block(codec: _Codec, block: pa.RecordBatch) -> Columns:
    ids = codec.encode(to_python_strings(block["text"]))
    return {
        "n_tokens": pc.list_value_length(ids),
        "packed_ids": [
            row_tokens.values.to_numpy().astype(_ID_TYPE).tobytes()
            for row_tokens in ids
        ],
        "decoded": codec.decode(ids),
    }


def _merge_pairs_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    stop_by_start = {start: start + 1 for start in range(len(word))}
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_stop and boundary in stop_by_start:
            pair_start = start_by_stop[boundary]
            pair_stop = stop_by_start[boundary]
            if (rank := ranks.get(word[pair_start:pair_stop])) is not None:
                heapq.heappush(heap, (rank, pair_start, boundary, pair_stop))

    for position in range(1, len(word)):
        push_candidate(position)
    while heap:
        _, pair_start, boundary, pair_stop = heapq.heappop(heap)
        if (start_by_stop.get(boundary), stop_by_start.get(boundary)) == (
            pair_start,
            pair_stop,
        ):
            del start_by_stop[boundary], stop_by_start[boundary]
            stop_by_start[pair_start], start_by_stop[pair_stop] = pair_stop, pair_start
            push_candidate(pair_start)
            push_candidate(pair_stop)
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
