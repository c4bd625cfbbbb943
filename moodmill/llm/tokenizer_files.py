"""Broadcast tokenizer files so that executors do not need filesystem access to them."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast file identified by its SHA-256 `digest`. Calling the instance loads its content with `reader`."""

    digest: str
    reader: Callable[[bytes], object]
    content: Broadcast = field(compare=False)

    @classmethod
    def ship(
        cls, spark: SparkSession, path: str, reader: Callable[[bytes], object]
    ) -> "TokenizerFile":
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is too large for a tokenizer: more than {MAX_FILE_BYTES} bytes"
            )
        content = Path(path).read_bytes()
        return cls(
            hashlib.sha256(content).hexdigest(),
            reader,
            spark.sparkContext.broadcast(content),
        )

    def __call__(self) -> object:
        return self.reader(self.content.value)
