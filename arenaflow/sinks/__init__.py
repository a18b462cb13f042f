"""File writers for lines, fixed shard counts and per-window folders."""

from arenaflow.sinks.files import (
    read_windowed_lines,
    write_lines,
    write_lines_sharded,
    write_partitioned_lines,
    write_windowed_lines,
)

__all__ = [
    "read_windowed_lines",
    "write_lines",
    "write_lines_sharded",
    "write_partitioned_lines",
    "write_windowed_lines",
]
