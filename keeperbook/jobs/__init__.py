"""Batch jobs that write to a store. Each can be safely interrupted at any point and rerun."""
