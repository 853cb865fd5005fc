"""Readers and writers for every format the jobs use."""

from geotally.sources.assignments import scan_assignments, write_assignments
from geotally.sources.points import (
    centroid_lines, from_rows, point_lines, scan_centroids, scan_points, write_centroids, write_points,
)
from geotally.sources.synthetic import generate_centers, generate_points
from geotally.sources.tables import read_table, table_path
from geotally.sources.text import scan_text, scan_word_counts, write_word_counts
from geotally.sources.towers import scan_towers, write_towers

__all__ = [
    "centroid_lines", "from_rows", "generate_centers", "generate_points", "point_lines",
    "read_table", "scan_assignments", "scan_centroids", "scan_points", "scan_text",
    "scan_towers", "scan_word_counts", "table_path", "write_assignments", "write_centroids",
    "write_points", "write_towers", "write_word_counts",
]
