"""Tokenized documents as flat binary files that training can memory-map.

Documents are range-partitioned by id and sorted, so that the files, read in the
order of their parts, hold all ids in ascending document order. Each part is

* ``<name>.bin``: the token ids of all its documents, as unsigned 16-bit integers
  (32-bit for vocabularies over 65,536), and
* ``<name>.idx``: per document its id and its end in the ``.bin`` file, counted in
  tokens, both as 64-bit integers. Documents without an id come first, with 0 as id.

The table of parts says which files belong together, and how many documents have no id. Their first token's global
position comes from prefix sums over it. Files of failed attempts aren't in it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesense.session import new_work_dir

from .common import SLICE_ROWS, read_table, shared_files, stored, texts_of
from .encoding import crc32_of, tokenizer_path, worker_encoder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PARTS = "part long, file string, id_bytes int, n_docs long, n_unnamed long, n_tokens long"
READ_DOCS = 4096


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``, below ``folder``,
    which all executors must share. Returns the table of parts with ``base``, the
    number of tokens before each. NULL and empty texts hold the end id alone;
    repeated ids stay next to each other."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = shared_files(folder)
        encoder = worker_encoder(tokenizer)
        end, part = np.array([end_id], encoder.dtype).tobytes(), TaskContext.get().partitionId()
        name, n_docs, n_unnamed, n_tokens = f"part-{part:05d}-{uuid.uuid4().hex}", 0, 0, 0
        files.create_dir(path, recursive=True)
        with (files.open_output_stream(f"{path}/{name}.bin") as ids,
              files.open_output_stream(f"{path}/{name}.idx") as index):
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_ROWS):
                    rows = batch.slice(at, SLICE_ROWS).to_pydict()
                    data = [d + end for d in encoder.encode(rows["text"])]
                    ids.write(b"".join(data))
                    ends = n_tokens + np.cumsum([len(d) // encoder.dtype.itemsize for d in data])
                    keys = np.array([k or 0 for k in rows["doc_id"]])
                    n_unnamed += rows["doc_id"].count(None)
                    index.write(np.column_stack([keys, ends]).astype("<i8").tobytes())
                    n_docs, n_tokens = n_docs + len(data), int(ends[-1])
        if n_docs:
            yield pa.RecordBatch.from_pydict({
                "part": [part], "file": [name], "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
                "n_docs": [n_docs], "n_unnamed": [n_unnamed], "n_tokens": [n_tokens]})

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = stored(ordered.mapInArrow(write, PARTS), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Read the files of ``write_token_files`` back. Per document its id, the number
    of tokens before it, its token count and its ids' CRC-32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = shared_files(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            dtype = np.dtype(f"<u{part['id_bytes']}")
            name = f"{path}/{part['file']}"
            local = files.type_name == "local"
            with (pa.memory_map(f"{name}.bin") if local else files.open_input_file(f"{name}.bin")) as ids, \
                    files.open_input_stream(f"{name}.idx") as index:
                at, unnamed = 0, part["n_unnamed"]
                while data := index.read(16 * READ_DOCS):
                    keys, ends = np.frombuffer(data, "<i8").reshape(-1, 2).T
                    starts = np.concatenate([[at], ends[:-1]])
                    crcs = [crc32_of(np.frombuffer(ids.read(int(n) * dtype.itemsize), dtype))
                            for n in ends - starts]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(keys, mask=np.arange(len(keys)) < unnamed), "start": pa.array(part["base"] + starts),
                        "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array(crcs, pa.int64())})
                    at, unnamed = int(ends[-1]), unnamed - len(keys)

    spread = parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and list each document as read back."""
    folder = new_work_dir(spark, "token-files")
    parts = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER), folder)
    return read_token_files(parts, folder)
