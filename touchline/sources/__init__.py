"""I/O for input tables, the landing folder, snapshots, the warehouse and databases."""
