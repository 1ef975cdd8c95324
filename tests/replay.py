"""Replay a table as a stream: write it as files, in arrival order, into a folder."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def write_chunks(frames: list[pd.DataFrame], folder: str, schema: pa.Schema, start: int = 0) -> list[str]:
    """Write each frame as one Parquet file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    now = time.time()
    for i, frame in enumerate(frames, start=start):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def split_by(frame: pd.DataFrame, order: list[str], parts: int) -> list[pd.DataFrame]:
    frame = frame.sort_values(order, kind="stable").reset_index(drop=True)
    size = max(1, -(-len(frame) // parts))
    return [frame.iloc[i:i + size] for i in range(0, len(frame), size)]


def arrow_schema(path: str) -> pa.Schema:
    return pq.read_schema(path)
