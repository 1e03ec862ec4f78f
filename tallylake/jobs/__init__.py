"""Batch jobs that write to a lake. Each can be interrupted at any point and safely rerun."""
