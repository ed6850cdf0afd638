"""What three of the queries compute, stated again in DuckDB's SQL so that it can check them."""

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")

BENCHMARK_OVERLAP = (_FOLDER / "benchmark_overlap.sql").read_text()
NEAR_COPY_GROUPS = (_FOLDER / "near_copy_groups.sql").read_text()
REPEATED_LINE_REMOVAL = (_FOLDER / "repeated_line_removal.sql").read_text()
