"""Feeding a table to a stream in several files, with a stop between two runs."""

from __future__ import annotations

import os
import shutil
import time

import pyarrow.parquet as pq


def split_table(src: str, dest_dir: str, parts: int, order: str) -> list[str]:
    """Write the rows of Parquet file ``src`` as ``parts`` files sorted on ``order``.

    Returns the file paths in order; nothing is written to ``dest_dir`` yet,
    the files are staged beside it so a test can release them one by one.
    """
    table = pq.read_table(src).sort_by(order)
    staged = dest_dir + "_staged"
    os.makedirs(staged, exist_ok=True)
    os.makedirs(dest_dir, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(staged, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def release(paths: list[str], dest_dir: str) -> None:
    """Move staged files into the watched folder, oldest first, with distinct times."""
    for path in paths:
        target = os.path.join(dest_dir, os.path.basename(path))
        shutil.copyfile(path, target)
        stamp = time.time()
        os.utime(target, (stamp, stamp))
        time.sleep(0.02)
