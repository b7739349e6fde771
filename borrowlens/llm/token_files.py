"""Token ids as Arrow files of equal-length sequences that can be mapped into memory.

Documents are encoded, closed by an end id and laid end to end in ascending order of id.
The stream is cut into rows of ``SEQUENCE`` ids. Each file holds record batches with
fixed-size lists, so the ids and masks of row r start at r times the row length, and a
reader gets them from the mapped file without copying:

- ``input_ids``: the ids; the last row of a file is filled up with zeros;
- ``attention_mask``: true for ids, false for filling;
- ``document_end``: true at the last id of each document;
- ``doc_ids``: the documents that end in the row, in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens.llm.common import slices, text_or_empty
from borrowlens.llm.word_codec import text_encoder

SEQUENCE = 2048
ROWS_PER_BATCH = 256


def id_type(ids: int) -> str:
    """The smallest type for so many different ids: 16 bits for up to 65,536, else 32."""
    return "<u2" if ids <= 1 << 16 else "<u4"


def file_schema(ids: str) -> pa.Schema:
    """Schema of a token file with ids of the given type."""
    return pa.schema(
        [
            ("input_ids", pa.list_(pa.from_numpy_dtype(ids), SEQUENCE)),
            ("attention_mask", pa.list_(pa.bool_(), SEQUENCE)),
            ("document_end", pa.list_(pa.bool_(), SEQUENCE)),
            ("doc_ids", pa.list_(pa.int64())),
        ]
    )


class _Rows:
    """Documents waiting to be cut into rows."""

    def __init__(self, ids: str) -> None:
        self._type = ids
        self._ids: list[bytes] = []
        self._ends: list[int] = []
        self._docs: list[int | None] = []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._ids.append(ids.tobytes())
        self.waiting += len(ids)
        self._ends.append(self.waiting)
        self._docs.append(doc_id)

    def batch(self, rows: int) -> pa.RecordBatch:
        """The next ``rows`` rows, filled up if fewer ids are waiting."""
        ids, size = np.frombuffer(b"".join(self._ids), self._type), rows * SEQUENCE
        taken = min(size, len(ids))
        flat = np.zeros(size, self._type)
        flat[:taken] = ids[:taken]
        ends = np.array(self._ends, np.int64)
        inside = int(np.searchsorted(ends, taken, "right"))
        closing = np.zeros(size, bool)
        closing[ends[:inside] - 1] = True
        per_row = np.searchsorted(ends[:inside], np.arange(rows + 1) * SEQUENCE, "right").astype(np.int32)
        fixed = lambda values: pa.FixedSizeListArray.from_arrays(pa.array(values), SEQUENCE)
        out = pa.RecordBatch.from_arrays(
            [fixed(flat), fixed(np.arange(size) < taken), fixed(closing), pa.ListArray.from_arrays(pa.array(per_row), pa.array(self._docs[:inside], pa.int64()))],
            schema=file_schema(self._type),
        )
        self._ids, self._ends, self._docs = [ids[taken:].tobytes()], (ends[inside:] - taken).tolist(), self._docs[inside:]
        self.waiting -= taken
        return out


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> list[tuple[str, int]]:
    """Write all documents' ids to Arrow files in ``folder``; return (file, number of ids) in order.

    A null text counts as empty and gives the end id alone. Null ids come first; repeated ids
    lie side by side. Each task writes one file under a name of its own and then renames it,
    so a task that runs again replaces its file. ``folder`` may be any address that Arrow's
    file systems and all executors reach. An empty table gives one empty file or none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{root}/tokens-{TaskContext.get().partitionId():06d}.arrow"
        draft = f"{name}.{uuid.uuid4().hex}"
        encode, total = text_encoder(vocabulary, True), 0
        kind = id_type(max(encode.vocabulary_size, end_id + 1))
        end, rows = np.array([end_id], kind), _Rows(kind)
        with files.open_output_stream(draft) as out, pa.ipc.new_file(out, file_schema(kind)) as writer:
            for part in slices(batches):
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    tokens = np.concatenate([np.frombuffer(encode(text), "<u4").astype(kind), end])
                    rows.add(doc_id, tokens)
                    total += len(tokens)
                    if rows.waiting >= ROWS_PER_BATCH * SEQUENCE:
                        writer.write_batch(rows.batch(rows.waiting // SEQUENCE))
            if rows.waiting:
                writer.write_batch(rows.batch(-(-rows.waiting // SEQUENCE)))
        files.move(draft, name)
        yield pa.RecordBatch.from_pydict({"file": [name], "tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(run, "file string, tokens long").collect()
    scheme = folder.split(":", 1)[0] + "://" if "://" in folder else ""
    return [(scheme + name, tokens) for name, tokens in sorted(map(tuple, written))]


class TokenRows:
    """Rows of one local token file by number, straight from the mapped file."""

    def __init__(self, path: str):
        reader = pa.ipc.open_file(pa.memory_map(path))
        self._batches = [reader.get_batch(i) for i in range(reader.num_record_batches)]
        self._ends = np.cumsum([b.num_rows for b in self._batches])

    def __len__(self) -> int:
        return int(self._ends[-1]) if len(self._ends) else 0

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the attention mask of a row; neither is copied."""
        if not 0 <= row < len(self):
            raise IndexError(row)
        at = int(np.searchsorted(self._ends, row, "right"))
        begin = (row - int(self._ends[at] - self._batches[at].num_rows)) * SEQUENCE
        ids, mask = (self._batches[at].column(c).values.slice(begin, SEQUENCE) for c in (0, 1))
        return ids.to_numpy(), mask


def read_documents(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files, in the stream's numbering.

    ``start`` counts the ids of all documents before it; ``token_ids`` are little-endian
    unsigned 32-bit integers, the end id included.
    """
    starts, total = [], 0
    for name, tokens in files:
        starts.append((name, total))
        total += tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for name, start in zip(listed.column(0).to_pylist(), listed.column(1).to_pylist()):
                store, path = pafs.FileSystem.from_uri(name)
                with (pa.memory_map(path) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(path)) as source:
                    reader = pa.ipc.open_file(source)
                    rest = b""
                    for i in range(reader.num_record_batches):
                        batch = reader.get_batch(i)
                        ids = batch.column(0).flatten().to_numpy().astype("<u4")
                        used = int(np.count_nonzero(batch.column(1).flatten().to_numpy(zero_copy_only=False)))
                        ends = np.flatnonzero(batch.column(2).flatten().to_numpy(zero_copy_only=False)) + 1
                        cuts = [0, *ends.tolist()]
                        found = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                        if found:
                            found[0], rest = rest + found[0], b""
                        rest += ids[cuts[-1] : used].tobytes()
                        sizes = np.array([len(x) // 4 for x in found], np.int64)
                        begins = start + np.cumsum(sizes) - sizes
                        start += int(sizes.sum())
                        yield pa.RecordBatch.from_arrays([batch.column(3).flatten(), pa.array(begins, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "start", "token_ids"])

    listed = spark.createDataFrame(starts, "file string, start long").repartition(max(1, len(starts)))
    return listed.mapInArrow(run, "doc_id long, start long, token_ids binary")

