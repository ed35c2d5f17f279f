"""Batch jobs that publish tables. Each job can be interrupted at any point and safely rerun."""
