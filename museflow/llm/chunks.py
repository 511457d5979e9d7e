"""Small helpers shared by the text operators."""

import os
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from museflow.sources.tables import table_path

# Words, as the corpus operators define them: runs of characters between ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a whole table; other columns never leave the files."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def list_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists are equally long and hold no nulls, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


class ChunkCache(dict):
    """Encodings of text chunks that a tokenizer treats on their own, made on first use.

    The cache lives as long as the Python worker; at ``limit`` entries it is
    emptied, which bounds its memory and costs only time.
    """

    def __init__(self, encode: Callable[[str], Any], limit: int = 200_000):
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, chunk: str) -> Any:
        if len(self) >= self.limit:
            self.clear()
        self[chunk] = encoded = self.encode(chunk)
        return encoded

    def of(self, chunks: list[str]) -> Iterator:
        """The encoding of each chunk, in order."""
        return map(self.__getitem__, chunks)
